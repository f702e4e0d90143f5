WITH portal AS (SELECT DISTINCT split_part(serial_number, '.', 1) AS suggested_serial FROM serialship WHERE serial_number IS NOT NULL),
strange AS (
  SELECT serial_number, count(DISTINCT step_id) AS n_steps FROM prep_process
  WHERE serial_number IS NOT NULL AND serial_number NOT IN (SELECT suggested_serial FROM portal) GROUP BY serial_number),
pairs AS (SELECT * FROM strange, portal WHERE damerau_levenshtein(serial_number, suggested_serial) = 1)
SELECT serial_number, suggested_serial, n_steps, EXISTS (
  SELECT 1 FROM prep_process s JOIN rma_dim r ON r.rma_number = s.rma_number JOIN serialship p ON p.id = r.Serial_detail_id
  WHERE s.serial_number = pairs.serial_number AND split_part(p.serial_number, '.', 1) = pairs.suggested_serial) AS same_rma
FROM pairs
