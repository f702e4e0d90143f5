SELECT step_id, split_part(serial_number, '.', 1) AS serial_number, rma_number, workorder, trans_seq,
       sn_attr_code, operation, OPN_Map, status, datetime_checkin, datetime_checkout, dh_failure
FROM step_previous
