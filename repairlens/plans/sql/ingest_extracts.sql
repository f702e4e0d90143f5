SELECT 'process_steps' AS table_name, count(*) AS row_count FROM process_steps
UNION ALL SELECT 'current_operation', count(*) FROM current_operation
UNION ALL SELECT 'operations_mapping', count(*) FROM operations_mapping
UNION ALL SELECT 'parameter_readings', count(*) FROM parameter_readings
UNION ALL SELECT 'rma_dim', count(*) FROM rma_dim
UNION ALL SELECT 'serialship', count(*) FROM serialship
UNION ALL SELECT 'rma_operations', count(*) FROM rma_operations
UNION ALL SELECT 'repair_status', count(*) FROM repair_status
