SELECT DATE '2026-01-05' AS run_date, max(t) AS latest_activity,
       coalesce(max(t) < TIMESTAMP '2026-01-05 00:00:00', true) AS stale
FROM (SELECT datetime_checkin AS t FROM process_steps UNION ALL SELECT datetime_checkout FROM process_steps)
