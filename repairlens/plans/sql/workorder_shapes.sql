WITH shaped AS (
  SELECT CASE WHEN workorder IS NULL THEN 'missing work order'
              WHEN strpos(workorder, 'RMA') = 0 THEN 'no RMA marker'
              WHEN NOT regexp_full_match(wo_rma_number, '\p{N}+') THEN 'RMA part not numeric'
              WHEN wo_serial_number IS NULL THEN 'no serial part'
              WHEN serial_number IS NULL THEN 'step has no serial'
              ELSE 'serial differs' END AS shape
  FROM c_workorder),
shapes AS (
  SELECT * FROM (VALUES ('missing work order'), ('no RMA marker'), ('RMA part not numeric'),
                        ('no serial part'), ('step has no serial'), ('serial differs')) AS t(shape))
SELECT s.shape, coalesce(c.n, 0) AS n_rows
FROM shapes s LEFT JOIN (SELECT shape, count(*) AS n FROM shaped GROUP BY shape) c ON s.shape = c.shape
