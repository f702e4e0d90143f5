SELECT step_id, workorder, CASE WHEN regexp_full_match(rma_text, '[0-9]+') THEN rma_text END AS rma_text,
       CASE WHEN regexp_full_match(rma_text, '[0-9]+') THEN TRY_CAST(rma_text AS BIGINT) END AS rma_number
FROM (SELECT step_id, workorder,
             split_part(split_part(CASE WHEN strpos(workorder, 'RMA') > 0
                                        THEN substr(workorder, strpos(workorder, 'RMA') + 3) END, '-', 1), 'T', 1) AS rma_text
      FROM process_steps)
