SELECT c.step_id, c.serial_number,
       CASE WHEN regexp_full_match(c.rma_text, '[0-9]+') THEN TRY_CAST(c.rma_text AS BIGINT) END AS rma_number, c.workorder, c.status AS current_status, p.status AS process_status
FROM parsed_current c JOIN (SELECT DISTINCT step_id, status FROM process_steps) p ON c.step_id = p.step_id
WHERE c.status IS DISTINCT FROM p.status
