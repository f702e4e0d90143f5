WITH receipts AS (
  SELECT RMA_dim_id, min(date) AS first_receipt FROM prep_rma_ops
  WHERE process_status = 'Receipt' AND date IS NOT NULL GROUP BY RMA_dim_id),
ships AS (
  SELECT RMA_dim_id, max(date) AS last_shipped FROM prep_rma_ops
  WHERE process_status = 'Shipped' AND date IS NOT NULL GROUP BY RMA_dim_id),
steps AS (
  SELECT serial_number, rma_number, count(*) AS n FROM (
    SELECT split_part(serial_no, '.', 1) AS serial_number,
           CASE WHEN regexp_full_match(rma_text, '[0-9]+') THEN TRY_CAST(rma_text AS BIGINT) END AS rma_number
    FROM (SELECT serial_no,
                 split_part(split_part(CASE WHEN strpos(workorder, 'RMA') > 0
                                            THEN substr(workorder, strpos(workorder, 'RMA') + 3) END, '-', 1), 'T', 1) AS rma_text
          FROM process_steps))
  GROUP BY serial_number, rma_number)
SELECT u.RMA_dim_id, u.rma_number, u.serial_number, u.Current_Repair_Status, l.process_status AS Current_RMA_status,
       r.first_receipt, s.last_shipped, coalesce(n.n, 0) AS n_steps
FROM unit_repair u
LEFT JOIN rma_latest l ON u.RMA_dim_id = l.RMA_dim_id
LEFT JOIN receipts r ON u.RMA_dim_id = r.RMA_dim_id
LEFT JOIN ships s ON u.RMA_dim_id = s.RMA_dim_id
LEFT JOIN steps n ON u.serial_number IS NOT DISTINCT FROM n.serial_number AND u.rma_number IS NOT DISTINCT FROM n.rma_number
