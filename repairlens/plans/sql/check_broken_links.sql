WITH parents AS (SELECT DISTINCT split_part(serial_no, '.', 1) AS serial, trans_seq FROM process_steps),
links AS (
  SELECT 'parameter_readings' AS table_name, row(split_part(r.serial_no, '.', 1), r.trans_seq)::VARCHAR AS parent,
    EXISTS (SELECT 1 FROM parents p WHERE p.serial IS NOT DISTINCT FROM split_part(r.serial_no, '.', 1) AND p.trans_seq = r.trans_seq) AS found
  FROM parameter_readings r
  UNION ALL SELECT 'rma_dim', Serial_detail_id::VARCHAR, Serial_detail_id IN (SELECT id FROM serialship) FROM rma_dim
  UNION ALL SELECT 'rma_operations', RMA_dim_id::VARCHAR, RMA_dim_id IN (SELECT id FROM rma_dim) FROM rma_operations
  UNION ALL SELECT 'repair_status', RMA_dim_id::VARCHAR, RMA_dim_id IN (SELECT id FROM rma_dim) FROM repair_status)
SELECT table_name, count(*) AS n_rows, count(*) FILTER (NOT found) AS n_orphans, count(DISTINCT parent) FILTER (NOT found) AS n_missing
FROM links GROUP BY table_name
