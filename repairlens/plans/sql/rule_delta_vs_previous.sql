WITH today AS (
  SELECT dh_failure, 'step' AS grain, count(*) AS n FROM findings GROUP BY dh_failure
  UNION ALL SELECT dh_failure, 'unit', count(*) FROM unit_findings GROUP BY dh_failure),
prev AS (
  SELECT dh_failure, 'step' AS grain, count(*) AS n FROM step_previous GROUP BY dh_failure
  UNION ALL SELECT dh_failure, 'unit', count(*) FROM unit_previous GROUP BY dh_failure)
SELECT r.dh_failure, coalesce(t.n, 0) AS n_today, coalesce(p.n, 0) AS n_previous,
       coalesce(t.n, 0) - coalesce(p.n, 0) AS delta
FROM rule_labels r
LEFT JOIN today t ON r.dh_failure = t.dh_failure AND r.grain = t.grain
LEFT JOIN prev p ON r.dh_failure = p.dh_failure AND r.grain = p.grain
