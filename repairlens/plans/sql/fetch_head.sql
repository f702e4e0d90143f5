SELECT * FROM findings
ORDER BY step_id NULLS FIRST, serial_number NULLS FIRST, rma_number NULLS FIRST, workorder NULLS FIRST,
         trans_seq NULLS FIRST, sn_attr_code NULLS FIRST, operation NULLS FIRST, OPN_Map NULLS FIRST,
         status NULLS FIRST, datetime_checkin NULLS FIRST, datetime_checkout NULLS FIRST, dh_failure NULLS FIRST
LIMIT 100
