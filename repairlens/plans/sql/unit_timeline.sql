WITH steps AS (SELECT DISTINCT serial_number, rma_number, operation, step_id, datetime_checkin, datetime_checkout FROM prep_process)
SELECT u.RMA_dim_id, u.serial_number, u.rma_number, 'check-in' AS source, s.datetime_checkin AS event_time, s.operation AS event, s.step_id AS ref_id
FROM prep_units u JOIN steps s USING (serial_number, rma_number)
UNION SELECT u.RMA_dim_id, u.serial_number, u.rma_number, 'check-out', s.datetime_checkout, s.operation, s.step_id
FROM prep_units u JOIN steps s USING (serial_number, rma_number) WHERE s.datetime_checkout IS NOT NULL
UNION SELECT u.RMA_dim_id, u.serial_number, u.rma_number, 'rma', o.date, o.process_status, o.id FROM prep_units u JOIN prep_rma_ops o USING (RMA_dim_id)
UNION SELECT u.RMA_dim_id, u.serial_number, u.rma_number, 'repair', o.date, o.status, o.id FROM prep_units u JOIN prep_repair o USING (RMA_dim_id)
UNION SELECT u.RMA_dim_id, u.serial_number, u.rma_number, 'finding', CAST(c.file_date AS TIMESTAMP), c.dh_failure, c.step_id
FROM prep_units u JOIN step_case_history c USING (serial_number, rma_number)
UNION SELECT u.RMA_dim_id, u.serial_number, u.rma_number, 'finding', CAST(c.file_date AS TIMESTAMP), c.dh_failure, NULL
FROM prep_units u JOIN unit_case_history c USING (RMA_dim_id)
