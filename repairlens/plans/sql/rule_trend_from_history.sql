SELECT file_date, 'step' AS grain, dh_failure, count(*) AS n_cases FROM step_case_history GROUP BY ALL
UNION ALL
SELECT file_date, 'unit' AS grain, dh_failure, count(*) AS n_cases FROM unit_case_history GROUP BY ALL
