-- Distance of simulated from real online-store sales, measure by measure.
WITH RECURSIVE pos AS (
  SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY sibling_order, node_id)::VARCHAR AS p FROM category_tree
), walk AS (
  SELECT node_id, node_id AS root, cat_name FROM pos WHERE parent_id IS NULL
  UNION ALL SELECT c.node_id, w.root, c.cat_name FROM pos c JOIN walk w ON c.parent_id = w.node_id
), invoices AS (
  SELECT true AS real, unit_price, quantity, lower(trim(product_line)) AS label, try_strptime(split_part(dtme, ' ', 1), '%Y-%m-%d')::DATE AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id) AS rn FROM store_invoices) WHERE rn = 1
), lines AS (
  SELECT false AS real, unit_price, quantity, lower(trim(category)) AS label,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE END AS d
  FROM (SELECT DISTINCT transaction_id, unique_id, product_id, unit_price, quantity, date_purchased, category, cust_type, run_id, run_time
        FROM run_transactions WHERE lower(trim(cust_type)) = 'cust2')
), sales AS (SELECT * FROM invoices UNION ALL SELECT * FROM lines),
roots AS (
  SELECT label, arg_max(root, (score, -node_id)) AS root FROM (
    SELECT label, root, node_id, 1 - levenshtein(label, lower(trim(cat_name)))::DOUBLE / greatest(length(label), length(lower(trim(cat_name)))) AS score
    FROM (SELECT DISTINCT label FROM sales WHERE label <> ''), walk) GROUP BY 1
), long AS (
  SELECT 'unit_price' AS measure, real, unit_price AS v FROM sales UNION ALL SELECT 'quantity', real, quantity FROM sales
  UNION ALL SELECT 'root_category', real, root FROM sales LEFT JOIN roots USING (label)
  UNION ALL SELECT 'day_of_month', real, day(d) FROM sales
), counts AS (
  SELECT measure, v, count(*) FILTER (real) AS r, count(*) FILTER (NOT real) AS s FROM long WHERE v IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT *, r / nullif(sum(r) OVER m, 0) AS a, s / nullif(sum(s) OVER m, 0) AS b,
         sum(r) OVER o / nullif(sum(r) OVER m, 0) AS up_a, sum(s) OVER o / nullif(sum(s) OVER m, 0) AS up_b
  FROM counts WINDOW m AS (PARTITION BY measure), o AS (PARTITION BY measure ORDER BY v)
)
SELECT measure, sum(r)::BIGINT AS real_rows, sum(s)::BIGINT AS simulated_rows,
       CASE WHEN measure IN ('unit_price', 'quantity') THEN max(abs(up_a - up_b)) ELSE sum(abs(a - b)) / 2 END AS distance
FROM shares GROUP BY measure
