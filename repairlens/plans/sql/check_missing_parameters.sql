SELECT * FROM c_missing
