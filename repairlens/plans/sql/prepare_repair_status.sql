SELECT * FROM prep_repair
