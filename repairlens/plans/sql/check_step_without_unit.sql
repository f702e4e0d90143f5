SELECT * FROM c_without_unit
