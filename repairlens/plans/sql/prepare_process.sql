SELECT * FROM prep_process
