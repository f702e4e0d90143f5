WITH RECURSIVE pairs AS (
  SELECT serial_number, rma_number FROM prep_process UNION SELECT serial_number, rma_number FROM prep_units),
nodes AS (
  SELECT 's:' || serial_number AS node FROM pairs WHERE serial_number IS NOT NULL
  UNION SELECT 'r:' || CAST(rma_number AS VARCHAR) FROM pairs WHERE rma_number IS NOT NULL),
edges AS (
  SELECT 's:' || serial_number AS a, 'r:' || CAST(rma_number AS VARCHAR) AS b FROM pairs
  WHERE serial_number IS NOT NULL AND rma_number IS NOT NULL
  UNION SELECT 'r:' || CAST(rma_number AS VARCHAR), 's:' || serial_number FROM pairs
  WHERE serial_number IS NOT NULL AND rma_number IS NOT NULL),
reach(node, comp) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, r.comp FROM reach r JOIN edges e ON e.a = r.node),
labelled AS (SELECT node, min(comp) AS component FROM reach GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS n_nodes FROM labelled
