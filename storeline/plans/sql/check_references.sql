-- Non-null foreign keys without a parent.
WITH tx AS (SELECT *, lower(trim(cust_type)) AS t FROM run_transactions),
o1 AS (SELECT product_id AS k FROM tx WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM run_products WHERE product_id IS NOT NULL)),
o2 AS (SELECT t || '|' || unique_id::VARCHAR AS k FROM tx WHERE unique_id IS NOT NULL AND NOT (
         (t = 'cust1' AND unique_id IN (SELECT unique_id FROM run_cust1 WHERE unique_id IS NOT NULL)) OR
         (t = 'cust2' AND unique_id IN (SELECT unique_id FROM run_cust2 WHERE unique_id IS NOT NULL)))),
o3 AS (SELECT product_id AS k FROM restock_orders WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM run_products WHERE product_id IS NOT NULL)),
o4 AS (SELECT product_id AS k FROM product_master WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM run_products WHERE product_id IS NOT NULL))
SELECT 'transactions_product' AS relation, count(*) AS orphan_rows, count(DISTINCT k) AS orphan_keys FROM o1
UNION ALL SELECT 'transactions_customer', count(*), count(DISTINCT k) FROM o2
UNION ALL SELECT 'orders_product', count(*), count(DISTINCT k) FROM o3
UNION ALL SELECT 'master_product', count(*), count(DISTINCT k) FROM o4
