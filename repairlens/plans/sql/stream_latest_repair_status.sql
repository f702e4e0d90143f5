SELECT RMA_dim_id, status, date, id FROM repair_latest
