-- Cheapest product of the request's category at or under the wanted price, else the first.
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
                 FROM run_transactions) WHERE rn = 1
), prods AS (
  SELECT product_id, unit_price, lower(trim(string_split(category, '>')[-1])) AS leaf FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run_time DESC, run_id DESC) AS rn
    FROM run_products WHERE product_id IS NOT NULL) WHERE rn = 1
), req AS (
  SELECT transaction_id, lower(trim(category)) AS leaf, unit_price AS wanted FROM lines
  WHERE category IS NOT NULL AND unit_price IS NOT NULL
), cheapest AS (
  SELECT r.transaction_id, arg_min(p.product_id, (p.unit_price, -p.product_id)) AS pid,
         min(p.unit_price) AS price
  FROM req r JOIN prods p ON p.leaf = r.leaf AND p.unit_price <= r.wanted GROUP BY 1
), firsts AS (
  SELECT leaf, arg_min(product_id, product_id) AS pid, arg_min(unit_price, product_id) AS price
  FROM prods GROUP BY leaf
)
SELECT r.transaction_id, coalesce(c.pid, f.pid) AS matched_product_id,
       CASE WHEN c.pid IS NOT NULL THEN c.price ELSE f.price END AS matched_price,
       CASE WHEN f.pid IS NULL THEN NULL ELSE c.pid IS NOT NULL END AS within_price
FROM req r LEFT JOIN cheapest c ON c.transaction_id = r.transaction_id LEFT JOIN firsts f ON f.leaf = r.leaf
