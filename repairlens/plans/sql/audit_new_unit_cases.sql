SELECT a.* FROM unit_findings a
WHERE NOT EXISTS (SELECT 1 FROM unit_previous b
                  WHERE a.RMA_dim_id IS NOT DISTINCT FROM b.RMA_dim_id
                    AND a.serial_number IS NOT DISTINCT FROM b.serial_number
                    AND a.rma_number IS NOT DISTINCT FROM b.rma_number
                    AND a.dh_failure IS NOT DISTINCT FROM b.dh_failure)
