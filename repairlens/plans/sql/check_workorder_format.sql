SELECT * FROM c_workorder
