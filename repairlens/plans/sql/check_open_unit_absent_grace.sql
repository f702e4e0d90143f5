SELECT * FROM c_open_absent
WHERE RMA_dim_id IN (SELECT RMA_dim_id FROM prep_rma_ops
                     WHERE process_status = 'Receipt' AND date IS NOT NULL
                     GROUP BY RMA_dim_id
                     HAVING date_diff('day', CAST(min(date) AS DATE), DATE '2025-07-01') >= 3)
