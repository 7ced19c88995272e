-- Flattened category tree with each node's first listing source.
WITH RECURSIVE pos AS (
  SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY sibling_order, node_id)::VARCHAR AS p
  FROM category_tree
), walk AS (
  SELECT node_id, p AS cat_id, '-' AS parent_id, 1 AS level, cat_name, cat_name AS path
  FROM pos WHERE parent_id IS NULL
  UNION ALL
  SELECT c.node_id, w.cat_id || '-' || c.p, w.cat_id, w.level + 1, c.cat_name, w.path || ' > ' || c.cat_name
  FROM pos c JOIN walk w ON c.parent_id = w.node_id
), labels AS (
  SELECT DISTINCT 1 AS pr, 'Product' AS source, lower(trim(category_name)) AS k FROM catalog_listings WHERE category_name IS NOT NULL
  UNION ALL SELECT DISTINCT 2, 'Commerce', lower(trim(product_line)) FROM store_invoices WHERE product_line IS NOT NULL
  UNION ALL SELECT DISTINCT 3, 'Transaction', lower(trim(category)) FROM run_transactions WHERE category IS NOT NULL
), firsts AS (
  SELECT w.node_id, arg_min(l.source, l.pr) AS source
  FROM walk w JOIN labels l ON l.k = lower(trim(w.cat_name)) GROUP BY 1
)
SELECT w.node_id, w.cat_id, w.parent_id, w.level::INT AS level, w.cat_name, w.path,
       coalesce(f.source, 'Surrogate') AS source
FROM walk w LEFT JOIN firsts f ON f.node_id = w.node_id
