-- Best tree node of every distinct source label by edit-distance ratio.
WITH RECURSIVE pos AS (
  SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY sibling_order, node_id)::VARCHAR AS p
  FROM category_tree
), walk AS (
  SELECT node_id, p AS cat_id, cat_name, cat_name AS path FROM pos WHERE parent_id IS NULL
  UNION ALL
  SELECT c.node_id, w.cat_id || '-' || c.p, c.cat_name, w.path || ' > ' || c.cat_name
  FROM pos c JOIN walk w ON c.parent_id = w.node_id
), labels AS (
  SELECT DISTINCT 'Product' AS source, category_name AS label FROM catalog_listings
  UNION SELECT DISTINCT 'Commerce', product_line FROM store_invoices
  UNION SELECT DISTINCT 'Transaction', category FROM run_transactions
), scored AS (
  SELECT l.source, l.label, w.node_id, w.cat_id, w.path,
         CASE WHEN greatest(length(lower(trim(l.label))), length(lower(trim(w.cat_name)))) = 0 THEN 100.0
              ELSE 100.0 * (1 - levenshtein(lower(trim(l.label)), lower(trim(w.cat_name)))::DOUBLE
                         / greatest(length(lower(trim(l.label))), length(lower(trim(w.cat_name))))) END AS score
  FROM labels l CROSS JOIN walk w WHERE l.label IS NOT NULL AND l.label <> ''
)
SELECT source, label, arg_max(node_id, (score, -node_id)) AS node_id, arg_max(cat_id, (score, -node_id)) AS cat_id,
       arg_max(path, (score, -node_id)) AS path, max(score) AS score, max(score) = 100 AS exact
FROM scored GROUP BY 1, 2
