WITH counts AS (
  SELECT serial_number, trans_seq, count(DISTINCT parameter_id) AS n FROM prep_parameters GROUP BY serial_number, trans_seq),
per_step AS (
  SELECT p.OPN_Map, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT step_id, OPN_Map, serial_number, trans_seq FROM prep_process) p LEFT JOIN counts c
    ON p.serial_number IS NOT DISTINCT FROM c.serial_number AND p.trans_seq IS NOT DISTINCT FROM c.trans_seq)
SELECT OPN_Map, count(*) AS n_steps, count(*) FILTER (WHERE n > 0) AS n_with_readings,
       (count(*) FILTER (WHERE n > 0)) / count(*) AS share_with_readings,
       CAST(median(n) AS DOUBLE) AS median_readings
FROM per_step GROUP BY OPN_Map
