SELECT * FROM c_open_absent
