SELECT r.dh_failure, r.grain, coalesce(c.n, 0) AS n_rows
FROM rule_labels r LEFT JOIN (
  SELECT dh_failure, 'step' AS grain, count(*) AS n FROM findings GROUP BY dh_failure
  UNION ALL SELECT dh_failure, 'unit', count(*) FROM unit_findings GROUP BY dh_failure) c
  ON r.dh_failure = c.dh_failure AND r.grain = c.grain
