SELECT * FROM prep_current c WHERE c.step_id NOT IN (SELECT step_id FROM process_steps)
