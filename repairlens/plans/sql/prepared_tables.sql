-- Prepared tables, status lookups and check results over the raw tables,
-- written independently of the Spark plans as their reference.
mapping AS (
  SELECT operation AS map_operation, OPN_Map FROM operations_mapping
),
parsed_steps AS (
  SELECT step_id, split_part(serial_no, '.', 1) AS serial_number, workorder, trans_seq, sn_attr_code,
         operation, status, datetime_checkin, datetime_checkout,
         split_part(split_part(CASE WHEN strpos(workorder, 'RMA') > 0
                                    THEN substr(workorder, strpos(workorder, 'RMA') + 3) END, '-', 1), 'T', 1) AS rma_text
  FROM process_steps
),
prep_process AS (
  SELECT step_id, serial_number, workorder, trans_seq, sn_attr_code, operation, status,
         datetime_checkin, datetime_checkout, OPN_Map,
         CASE WHEN regexp_full_match(rma_text, '[0-9]+') THEN TRY_CAST(rma_text AS BIGINT) END AS rma_number
  FROM parsed_steps LEFT JOIN mapping ON operation IS NOT DISTINCT FROM map_operation
),
parsed_current AS (
  SELECT step_id, split_part(serial_no, '.', 1) AS serial_number, workorder, trans_seq, sn_attr_code,
         operation, status, datetime_checkin, datetime_checkout,
         split_part(split_part(CASE WHEN strpos(workorder, 'RMA') > 0
                                    THEN substr(workorder, strpos(workorder, 'RMA') + 3) END, '-', 1), 'T', 1) AS rma_text
  FROM current_operation
),
prep_current AS (
  SELECT step_id, serial_number, workorder, trans_seq, sn_attr_code, operation, status,
         datetime_checkin, datetime_checkout, OPN_Map,
         CASE WHEN regexp_full_match(rma_text, '[0-9]+') THEN TRY_CAST(rma_text AS BIGINT) END AS rma_number
  FROM parsed_current LEFT JOIN mapping ON operation IS NOT DISTINCT FROM map_operation
),
prep_parameters AS (
  SELECT parameter_id, split_part(serial_no, '.', 1) AS serial_number, trans_seq, sn_attr_code, attribute_code,
         parameter_name, parameter_value, datetime_script
  FROM parameter_readings
),
prep_units AS (
  SELECT r.id AS RMA_dim_id, r.rma_number, split_part(s.serial_number, '.', 1) AS serial_number
  FROM rma_dim r LEFT JOIN serialship s ON r.Serial_detail_id = s.id
  WHERE r.FA_location IN ('FBN', 'FPT') AND r.created_from IS DISTINCT FROM 'NONRMA'
),
prep_rma_ops AS (
  SELECT id, process_status, CAST(CAST(date AS DATE) AS TIMESTAMP) AS date, RMA_dim_id FROM rma_operations
),
prep_repair AS (
  SELECT id, status,
         CAST(CAST(date AS DATE) AS TIMESTAMP)
           + CASE WHEN time IS NULL THEN INTERVAL 0 SECOND
                  ELSE to_seconds(CAST(split_part(time, ':', 1) AS BIGINT) * 3600
                                  + CAST(split_part(time, ':', 2) AS BIGINT) * 60
                                  + CAST(split_part(time, ':', 3) AS DOUBLE)) END AS date,
         RMA_dim_id
  FROM repair_status
),
repair_latest AS (
  SELECT RMA_dim_id, status, date, id FROM (
    SELECT *, row_number() OVER (PARTITION BY RMA_dim_id
                                 ORDER BY date DESC NULLS FIRST, id DESC NULLS FIRST, status DESC NULLS LAST) AS rn
    FROM prep_repair) WHERE rn = 1
),
rma_latest AS (
  SELECT RMA_dim_id, process_status FROM (
    SELECT *, row_number() OVER (PARTITION BY RMA_dim_id
                                 ORDER BY date DESC NULLS FIRST, id DESC NULLS FIRST, process_status DESC NULLS LAST) AS rn
    FROM prep_rma_ops) WHERE rn = 1
),
unit_repair AS (
  SELECT u.RMA_dim_id, u.rma_number, u.serial_number, l.status AS Current_Repair_Status
  FROM prep_units u LEFT JOIN repair_latest l ON u.RMA_dim_id = l.RMA_dim_id
),
shipped_units AS (
  SELECT DISTINCT u.serial_number, u.rma_number
  FROM prep_units u JOIN prep_rma_ops o ON o.RMA_dim_id = u.RMA_dim_id
  WHERE o.process_status = 'Shipped' AND o.date IS NOT NULL
),
diagnosis AS (
  SELECT * FROM prep_process WHERE operation IN ('RMA08', 'RMA09')
),
reading_max AS (
  SELECT serial_number, trans_seq, max(datetime_script) AS max_parameter_entry_datetime
  FROM prep_parameters WHERE serial_number IS NOT NULL AND trans_seq IS NOT NULL
  GROUP BY serial_number, trans_seq
),
c_unknown AS (
  SELECT *, 'Unknown operation' AS dh_failure FROM prep_process WHERE OPN_Map IS NULL
),
c_without_unit AS (
  SELECT p.*, 'RMA not found in Portal' AS dh_failure FROM prep_process p
  WHERE NOT EXISTS (SELECT 1 FROM prep_units u
                    WHERE u.serial_number IS NOT DISTINCT FROM p.serial_number
                      AND u.rma_number IS NOT DISTINCT FROM p.rma_number)
),
wo_split AS (
  SELECT p.*, string_split(CASE WHEN strpos(workorder, 'RMA') > 0
                                THEN substr(workorder, strpos(workorder, 'RMA') + 3) END, '-') AS wo_extract
  FROM prep_process p
),
c_workorder AS (
  SELECT step_id, serial_number, workorder, trans_seq, sn_attr_code, operation, status, datetime_checkin,
         datetime_checkout, OPN_Map, rma_number, 'Incorrect workorder format' AS dh_failure,
         wo_extract, wo_extract[1] AS wo_rma_number, wo_extract[2] AS wo_serial_number
  FROM wo_split
  WHERE NOT coalesce(regexp_full_match(wo_extract[1], '\p{N}+') AND wo_extract[2] = serial_number, false)
),
c_closed AS (
  SELECT c.*, 'Repair Close status incorrect' AS dh_failure FROM prep_current c
  WHERE EXISTS (SELECT 1 FROM unit_repair u
                WHERE u.Current_Repair_Status = 'Repair Close'
                  AND u.serial_number IS NOT DISTINCT FROM c.serial_number
                  AND u.rma_number IS NOT DISTINCT FROM c.rma_number)
    AND NOT coalesce(upper(c.status) IN ('SALVAGE', 'SHIPPED', 'SCRAPED'), false)
),
c_missing AS (
  SELECT d.*, 'trans_seq not found in Parameter' AS dh_failure FROM diagnosis d
  WHERE NOT EXISTS (SELECT 1 FROM prep_parameters r
                    WHERE r.serial_number IS NOT DISTINCT FROM d.serial_number
                      AND r.trans_seq IS NOT DISTINCT FROM d.trans_seq)
),
c_late AS (
  SELECT d.*, 'Parameter entry made after process checkout' AS dh_failure, m.max_parameter_entry_datetime
  FROM diagnosis d JOIN reading_max m ON d.serial_number = m.serial_number AND d.trans_seq = m.trans_seq
  WHERE m.max_parameter_entry_datetime > d.datetime_checkout
),
c_shipped AS (
  SELECT p.*, 'Oracle shipped units still in WIP' AS dh_failure FROM prep_process p
  WHERE EXISTS (SELECT 1 FROM shipped_units s
                WHERE s.serial_number IS NOT DISTINCT FROM p.serial_number
                  AND s.rma_number IS NOT DISTINCT FROM p.rma_number)
),
c_open_absent AS (
  SELECT RMA_dim_id, rma_number, serial_number, Current_Repair_Status AS current_repair_status,
         'Absent from FITS' AS dh_failure
  FROM unit_repair u
  WHERE Current_Repair_Status IS NOT NULL AND Current_Repair_Status <> 'Repair Close'
    AND NOT EXISTS (SELECT 1 FROM prep_process p
                    WHERE p.serial_number IS NOT DISTINCT FROM u.serial_number
                      AND p.rma_number IS NOT DISTINCT FROM u.rma_number)
),
findings AS (
  SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status,
         datetime_checkin, datetime_checkout, dh_failure FROM c_unknown
  UNION ALL SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status,
         datetime_checkin, datetime_checkout, dh_failure FROM c_without_unit
  UNION ALL SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status,
         datetime_checkin, datetime_checkout, dh_failure FROM c_workorder
  UNION ALL SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status,
         datetime_checkin, datetime_checkout, dh_failure FROM c_closed
  UNION ALL SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status,
         datetime_checkin, datetime_checkout, dh_failure FROM c_missing
  UNION ALL SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status,
         datetime_checkin, datetime_checkout, dh_failure FROM c_late
  UNION ALL SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status,
         datetime_checkin, datetime_checkout, dh_failure FROM c_shipped
),
unit_findings AS (
  SELECT RMA_dim_id, serial_number, rma_number, dh_failure FROM c_open_absent
),
rule_labels AS (
  SELECT * FROM (VALUES
    (0, 'Unknown operation', 'step'),
    (1, 'RMA not found in Portal', 'step'),
    (2, 'Incorrect workorder format', 'step'),
    (3, 'Repair Close status incorrect', 'step'),
    (4, 'trans_seq not found in Parameter', 'step'),
    (5, 'Parameter entry made after process checkout', 'step'),
    (6, 'Oracle shipped units still in WIP', 'step'),
    (7, 'Absent from FITS', 'unit')) AS t(rule_order, dh_failure, grain)
),
step_previous AS (
  SELECT * FROM step_case_history
  WHERE file_date = (SELECT max(file_date) FROM step_case_history WHERE file_date < DATE '2026-01-05')
),
unit_previous AS (
  SELECT * FROM unit_case_history
  WHERE file_date = (SELECT max(file_date) FROM unit_case_history WHERE file_date < DATE '2026-01-05')
)
