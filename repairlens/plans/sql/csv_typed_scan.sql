SELECT step_id, serial_no, workorder, trans_seq, sn_attr_code, operation, status, datetime_checkin, datetime_checkout
FROM process_steps
