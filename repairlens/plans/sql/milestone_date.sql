SELECT u.RMA_dim_id, u.rma_number, u.serial_number, o.date AS shipped_date
FROM prep_units u LEFT JOIN (SELECT RMA_dim_id, date FROM prep_rma_ops WHERE process_status = 'Shipped') o
  ON u.RMA_dim_id = o.RMA_dim_id
