SELECT step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status,
       datetime_checkin, datetime_checkout, string_agg(f.dh_failure, ' | ' ORDER BY coalesce(r.rule_order, 7), f.dh_failure) AS dh_failure
FROM findings f LEFT JOIN rule_labels r ON f.dh_failure = r.dh_failure
GROUP BY step_id, serial_number, rma_number, workorder, trans_seq, sn_attr_code, operation, OPN_Map, status,
         datetime_checkin, datetime_checkout
