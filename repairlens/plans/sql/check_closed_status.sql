SELECT * FROM c_closed
