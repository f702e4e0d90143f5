SELECT c.*, 'Oracle shipped units still in WIP' AS dh_failure FROM prep_current c
WHERE c.OPN_Map = 'Debug'
  AND EXISTS (SELECT 1 FROM shipped_units s
              WHERE s.serial_number IS NOT DISTINCT FROM c.serial_number
                AND s.rma_number IS NOT DISTINCT FROM c.rma_number)
