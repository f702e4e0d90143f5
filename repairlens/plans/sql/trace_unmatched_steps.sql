WITH steps AS (SELECT DISTINCT step_id, serial_number, rma_number, workorder, datetime_checkin FROM c_without_unit),
units AS (
  SELECT r.id, r.rma_number, r.FA_location, r.created_from, split_part(s.serial_number, '.', 1) AS serial_number,
    (SELECT min(CAST(o.date AS DATE)) FROM rma_operations o WHERE o.RMA_dim_id = r.id AND o.process_status = 'Receipt') AS received
  FROM rma_dim r JOIN serialship s ON s.id = r.Serial_detail_id),
ranked AS (
  SELECT s.*, u.id, u.rma_number AS unit_rma, u.FA_location, u.created_from,
    row_number() OVER (PARTITION BY s.step_id ORDER BY coalesce(u.rma_number = s.rma_number, false) DESC, u.received DESC NULLS LAST, u.id) AS place
  FROM steps s LEFT JOIN units u ON u.serial_number = s.serial_number
    AND (u.rma_number = s.rma_number OR u.received <= CAST(s.datetime_checkin AS DATE)))
SELECT step_id, serial_number, rma_number, workorder, id AS suggested_id, unit_rma AS suggested_rma_number, FA_location, created_from
FROM ranked WHERE place = 1
