SELECT l.dh_failure, coalesce(c.n, 0) AS n_rows
FROM (VALUES ('Unknown operation'), ('Incorrect workorder format')) AS l(dh_failure)
LEFT JOIN (SELECT dh_failure, count(*) AS n FROM
           (SELECT dh_failure FROM c_unknown UNION ALL SELECT dh_failure FROM c_workorder) GROUP BY dh_failure) c
  ON l.dh_failure = c.dh_failure
