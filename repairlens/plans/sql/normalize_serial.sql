SELECT step_id, serial_no, split_part(serial_no, '.', 1) AS serial_number FROM process_steps
