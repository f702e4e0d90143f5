WITH steps AS (
  SELECT DISTINCT step_id, split_part(serial_no, '.', 1) AS serial_number, operation, datetime_checkin, datetime_checkout
  FROM process_steps WHERE serial_no IS NOT NULL AND datetime_checkin < datetime_checkout)
SELECT a.step_id, a.serial_number, a.operation, a.datetime_checkin, a.datetime_checkout, count(*) AS n_overlaps
FROM steps a JOIN steps b ON b.serial_number = a.serial_number AND b.step_id <> a.step_id
  AND b.datetime_checkin < a.datetime_checkout AND a.datetime_checkin < b.datetime_checkout
GROUP BY ALL
