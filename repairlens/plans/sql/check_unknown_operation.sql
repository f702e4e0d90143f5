SELECT * FROM c_unknown
