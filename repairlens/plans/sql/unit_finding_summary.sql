SELECT serial_number, rma_number, count(*) AS n_findings, count(DISTINCT step_id) AS n_steps,
       list_sort(list(DISTINCT dh_failure)) AS labels
FROM findings GROUP BY serial_number, rma_number
