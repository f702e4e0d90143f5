SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status, datetime_checkin, datetime_checkout, dh_failure FROM c_unknown UNION ALL SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status, datetime_checkin, datetime_checkout, dh_failure FROM c_workorder
