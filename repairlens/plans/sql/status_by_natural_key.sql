WITH keyed AS (
  SELECT u.serial_number, u.rma_number, r.date, r.id, r.status
  FROM prep_repair r JOIN prep_units u ON r.RMA_dim_id = u.RMA_dim_id),
latest AS (
  SELECT serial_number, rma_number, status FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number, rma_number
                                 ORDER BY date DESC NULLS FIRST, id DESC NULLS FIRST, status DESC NULLS LAST) AS rn
    FROM keyed) WHERE rn = 1)
SELECT p.step_id, p.serial_number, p.rma_number, l.status AS Current_Repair_Status
FROM prep_process p LEFT JOIN latest l
  ON p.serial_number IS NOT DISTINCT FROM l.serial_number AND p.rma_number IS NOT DISTINCT FROM l.rma_number
