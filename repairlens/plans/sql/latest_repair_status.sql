SELECT * FROM unit_repair
