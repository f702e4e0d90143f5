SELECT * FROM prep_parameters
