WITH step_still AS (
  SELECT dh_failure, count(*) AS n FROM step_previous a WHERE EXISTS (SELECT 1 FROM findings b WHERE a.step_id IS NOT DISTINCT FROM b.step_id AND a.serial_number IS NOT DISTINCT FROM b.serial_number AND a.rma_number IS NOT DISTINCT FROM b.rma_number AND a.workorder IS NOT DISTINCT FROM b.workorder AND a.trans_seq IS NOT DISTINCT FROM b.trans_seq AND a.sn_attr_code IS NOT DISTINCT FROM b.sn_attr_code AND a.operation IS NOT DISTINCT FROM b.operation AND a.OPN_Map IS NOT DISTINCT FROM b.OPN_Map AND a.status IS NOT DISTINCT FROM b.status AND a.datetime_checkin IS NOT DISTINCT FROM b.datetime_checkin AND a.datetime_checkout IS NOT DISTINCT FROM b.datetime_checkout AND a.dh_failure IS NOT DISTINCT FROM b.dh_failure) GROUP BY dh_failure),
step_prev AS (SELECT dh_failure, count(*) AS n FROM step_previous GROUP BY dh_failure),
step_new AS (
  SELECT dh_failure, count(*) AS n FROM findings a WHERE NOT EXISTS (SELECT 1 FROM step_previous b WHERE a.step_id IS NOT DISTINCT FROM b.step_id AND a.serial_number IS NOT DISTINCT FROM b.serial_number AND a.rma_number IS NOT DISTINCT FROM b.rma_number AND a.workorder IS NOT DISTINCT FROM b.workorder AND a.trans_seq IS NOT DISTINCT FROM b.trans_seq AND a.sn_attr_code IS NOT DISTINCT FROM b.sn_attr_code AND a.operation IS NOT DISTINCT FROM b.operation AND a.OPN_Map IS NOT DISTINCT FROM b.OPN_Map AND a.status IS NOT DISTINCT FROM b.status AND a.datetime_checkin IS NOT DISTINCT FROM b.datetime_checkin AND a.datetime_checkout IS NOT DISTINCT FROM b.datetime_checkout AND a.dh_failure IS NOT DISTINCT FROM b.dh_failure) GROUP BY dh_failure),
unit_still AS (
  SELECT dh_failure, count(*) AS n FROM unit_previous a WHERE EXISTS (SELECT 1 FROM unit_findings b WHERE a.RMA_dim_id IS NOT DISTINCT FROM b.RMA_dim_id AND a.serial_number IS NOT DISTINCT FROM b.serial_number AND a.rma_number IS NOT DISTINCT FROM b.rma_number AND a.dh_failure IS NOT DISTINCT FROM b.dh_failure) GROUP BY dh_failure),
unit_prev AS (SELECT dh_failure, count(*) AS n FROM unit_previous GROUP BY dh_failure),
unit_new AS (
  SELECT dh_failure, count(*) AS n FROM unit_findings a WHERE NOT EXISTS (SELECT 1 FROM unit_previous b WHERE a.RMA_dim_id IS NOT DISTINCT FROM b.RMA_dim_id AND a.serial_number IS NOT DISTINCT FROM b.serial_number AND a.rma_number IS NOT DISTINCT FROM b.rma_number AND a.dh_failure IS NOT DISTINCT FROM b.dh_failure) GROUP BY dh_failure)
SELECT r.dh_failure, r.grain,
       coalesce(CASE WHEN r.grain = 'step' THEN sp.n ELSE up.n END, 0) AS n_previous,
       coalesce(CASE WHEN r.grain = 'step' THEN ss.n ELSE us.n END, 0) AS n_still_open,
       coalesce(CASE WHEN r.grain = 'step' THEN sp.n ELSE up.n END, 0)
         - coalesce(CASE WHEN r.grain = 'step' THEN ss.n ELSE us.n END, 0) AS n_cleared,
       coalesce(CASE WHEN r.grain = 'step' THEN sn.n ELSE un.n END, 0) AS n_new
FROM rule_labels r
LEFT JOIN step_prev sp ON r.dh_failure = sp.dh_failure
LEFT JOIN step_still ss ON r.dh_failure = ss.dh_failure
LEFT JOIN step_new sn ON r.dh_failure = sn.dh_failure
LEFT JOIN unit_prev up ON r.dh_failure = up.dh_failure
LEFT JOIN unit_still us ON r.dh_failure = us.dh_failure
LEFT JOIN unit_new un ON r.dh_failure = un.dh_failure
