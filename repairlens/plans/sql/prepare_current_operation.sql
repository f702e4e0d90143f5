SELECT * FROM prep_current
