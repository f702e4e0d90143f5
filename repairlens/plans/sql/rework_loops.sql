WITH known AS (
  SELECT DISTINCT serial_number, rma_number, datetime_checkin, OPN_Map FROM prep_process
  WHERE serial_number IS NOT NULL AND rma_number IS NOT NULL AND datetime_checkin IS NOT NULL AND OPN_Map IS NOT NULL),
rounds AS (
  SELECT k.serial_number, k.rma_number, k.OPN_Map, k.datetime_checkin, count(v.datetime_checkin) AS round
  FROM known k LEFT JOIN known v
    ON v.OPN_Map = 'Verify' AND v.serial_number = k.serial_number AND v.rma_number = k.rma_number
   AND v.datetime_checkin < k.datetime_checkin
  WHERE k.OPN_Map <> 'Verify' GROUP BY ALL)
SELECT serial_number, rma_number, OPN_Map, count(DISTINCT round) - 1 AS n_returns
FROM rounds GROUP BY ALL HAVING count(DISTINCT round) > 1
