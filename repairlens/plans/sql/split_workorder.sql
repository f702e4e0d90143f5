SELECT step_id, workorder, wo_extract, wo_extract[1] AS wo_rma_number, wo_extract[2] AS wo_serial_number,
       CASE WHEN wo_extract[1] IS NOT NULL THEN regexp_full_match(wo_extract[1], '\p{N}+') END AS wo_numeric
FROM (SELECT step_id, workorder,
             string_split(CASE WHEN strpos(workorder, 'RMA') > 0
                               THEN substr(workorder, strpos(workorder, 'RMA') + 3) END, '-') AS wo_extract
      FROM process_steps)
