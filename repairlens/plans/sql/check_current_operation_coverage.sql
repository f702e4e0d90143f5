SELECT * FROM prep_units u
WHERE NOT EXISTS (SELECT 1 FROM prep_current c
                  WHERE c.serial_number IS NOT DISTINCT FROM u.serial_number
                    AND c.rma_number IS NOT DISTINCT FROM u.rma_number)
