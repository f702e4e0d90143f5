WITH d AS (SELECT DISTINCT * FROM findings),
h AS (SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status, datetime_checkin, datetime_checkout, dh_failure, min(file_date) AS first_date FROM step_case_history GROUP BY ALL)
SELECT a.step_id, a.serial_number, a.rma_number, a.workorder, a.trans_seq, a.sn_attr_code, a.operation, a.OPN_Map, a.status, a.datetime_checkin, a.datetime_checkout, a.dh_failure, coalesce(b.first_date, DATE '2026-01-05') AS first_seen,
       date_diff('day', coalesce(b.first_date, DATE '2026-01-05'), DATE '2026-01-05') AS days_open
FROM d a LEFT JOIN h b ON a.step_id IS NOT DISTINCT FROM b.step_id AND a.serial_number IS NOT DISTINCT FROM b.serial_number AND a.rma_number IS NOT DISTINCT FROM b.rma_number AND a.workorder IS NOT DISTINCT FROM b.workorder AND a.trans_seq IS NOT DISTINCT FROM b.trans_seq AND a.sn_attr_code IS NOT DISTINCT FROM b.sn_attr_code AND a.operation IS NOT DISTINCT FROM b.operation AND a.OPN_Map IS NOT DISTINCT FROM b.OPN_Map AND a.status IS NOT DISTINCT FROM b.status AND a.datetime_checkin IS NOT DISTINCT FROM b.datetime_checkin AND a.datetime_checkout IS NOT DISTINCT FROM b.datetime_checkout AND a.dh_failure IS NOT DISTINCT FROM b.dh_failure
