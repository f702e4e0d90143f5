SELECT a.* FROM findings a
WHERE NOT EXISTS (SELECT 1 FROM step_previous b WHERE a.step_id IS NOT DISTINCT FROM b.step_id AND a.serial_number IS NOT DISTINCT FROM b.serial_number AND a.rma_number IS NOT DISTINCT FROM b.rma_number AND a.workorder IS NOT DISTINCT FROM b.workorder AND a.trans_seq IS NOT DISTINCT FROM b.trans_seq AND a.sn_attr_code IS NOT DISTINCT FROM b.sn_attr_code AND a.operation IS NOT DISTINCT FROM b.operation AND a.OPN_Map IS NOT DISTINCT FROM b.OPN_Map AND a.status IS NOT DISTINCT FROM b.status AND a.datetime_checkin IS NOT DISTINCT FROM b.datetime_checkin AND a.datetime_checkout IS NOT DISTINCT FROM b.datetime_checkout AND a.dh_failure IS NOT DISTINCT FROM b.dh_failure)
