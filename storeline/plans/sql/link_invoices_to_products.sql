-- For each invoice the product at or below its category with the nearest price.
WITH RECURSIVE walk AS (
  SELECT node_id, cat_name, lower(trim(cat_name)) AS path FROM category_tree WHERE parent_id IS NULL
  UNION ALL SELECT c.node_id, c.cat_name, w.path || '>' || lower(trim(c.cat_name)) FROM category_tree c JOIN walk w ON c.parent_id = w.node_id
), invoices AS (
  SELECT *, lower(trim(product_line)) AS label FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id) AS rn FROM store_invoices) WHERE rn = 1
), nodes AS (
  SELECT label, arg_max(path, (score, -node_id)) AS path FROM (
    SELECT label, path, node_id, 1 - levenshtein(label, lower(trim(cat_name)))::DOUBLE / greatest(length(label), length(lower(trim(cat_name)))) AS score
    FROM (SELECT DISTINCT label FROM invoices WHERE label <> ''), walk) GROUP BY 1
), products AS (
  SELECT product_id, unit_price AS price, regexp_replace(lower(trim(category)), '\s*>\s*', '>', 'g') || '>' AS path
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_products) WHERE rn = 1
), ranked AS (
  SELECT i.invoice_id, p.product_id, p.price, round(abs(p.price - i.unit_price), 2) AS gap,
         row_number() OVER (PARTITION BY i.invoice_id ORDER BY round(abs(p.price - i.unit_price), 2), p.price, p.product_id) AS rn
  FROM invoices i JOIN nodes n USING (label) JOIN products p ON starts_with(p.path, n.path || '>')
  WHERE i.unit_price IS NOT NULL AND p.price IS NOT NULL
)
SELECT i.invoice_id, r.product_id, r.price AS product_price, r.gap AS price_gap
FROM invoices i LEFT JOIN ranked r ON r.invoice_id = i.invoice_id AND r.rn = 1
