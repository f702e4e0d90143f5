SELECT * FROM c_late
