WITH upto AS (SELECT * FROM step_case_history WHERE file_date <= DATE '2025-12-24'),
prev AS (SELECT * FROM upto WHERE file_date = (SELECT max(file_date) FROM upto WHERE file_date < DATE '2025-12-24')),
run AS (SELECT DISTINCT * EXCLUDE (file_date) FROM upto WHERE file_date = DATE '2025-12-24'),
marked AS (
  SELECT r.*, NOT EXISTS (SELECT 1 FROM prev p WHERE row(p.step_id, p.serial_number, p.rma_number, p.workorder, p.trans_seq, p.sn_attr_code, p.operation, p.OPN_Map, p.status, p.datetime_checkin, p.datetime_checkout, p.dh_failure)
    IS NOT DISTINCT FROM row(r.step_id, r.serial_number, r.rma_number, r.workorder, r.trans_seq, r.sn_attr_code, r.operation, r.OPN_Map, r.status, r.datetime_checkin, r.datetime_checkout, r.dh_failure)) AS is_new,
  (SELECT min(file_date) FROM upto p WHERE row(p.step_id, p.serial_number, p.rma_number, p.workorder, p.trans_seq, p.sn_attr_code, p.operation, p.OPN_Map, p.status, p.datetime_checkin, p.datetime_checkout)
    IS NOT DISTINCT FROM row(r.step_id, r.serial_number, r.rma_number, r.workorder, r.trans_seq, r.sn_attr_code, r.operation, r.OPN_Map, r.status, r.datetime_checkin, r.datetime_checkout)) AS first_seen
  FROM run r)
SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status, datetime_checkin, datetime_checkout,
  list(dh_failure ORDER BY dh_failure) AS labels, coalesce(list(dh_failure ORDER BY dh_failure) FILTER (is_new), []) AS new_labels, first_seen
FROM marked GROUP BY ALL
