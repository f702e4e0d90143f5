SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status, datetime_checkin, datetime_checkout, dh_failure, min(file_date) AS first_seen, max(file_date) AS last_seen, count(DISTINCT file_date) AS n_runs
FROM step_case_history GROUP BY ALL
