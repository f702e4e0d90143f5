SELECT step_id, count(*) AS n_rows FROM process_steps GROUP BY step_id HAVING count(*) > 1
