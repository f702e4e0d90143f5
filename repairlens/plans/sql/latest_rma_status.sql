SELECT u.RMA_dim_id, u.rma_number, u.serial_number, l.process_status AS Current_RMA_status
FROM prep_units u LEFT JOIN rma_latest l ON u.RMA_dim_id = l.RMA_dim_id
