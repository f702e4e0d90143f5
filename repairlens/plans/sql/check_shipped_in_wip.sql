SELECT * FROM c_shipped
