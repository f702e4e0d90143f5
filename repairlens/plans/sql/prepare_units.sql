SELECT * FROM prep_units
