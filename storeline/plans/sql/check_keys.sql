-- Null and duplicate keys of the run files and restock orders.
WITH t AS (
  SELECT 'run_transactions' AS table_name, transaction_id::VARCHAR AS k, transaction_id IS NULL AS nk FROM run_transactions
  UNION ALL SELECT 'run_cust1', unique_id::VARCHAR || '|' || run_id, unique_id IS NULL OR run_id IS NULL FROM run_cust1
  UNION ALL SELECT 'run_cust2', unique_id::VARCHAR || '|' || run_id, unique_id IS NULL OR run_id IS NULL FROM run_cust2
  UNION ALL SELECT 'run_products', product_id::VARCHAR || '|' || run_id, product_id IS NULL OR run_id IS NULL FROM run_products
  UNION ALL SELECT 'restock_orders', order_id::VARCHAR, order_id IS NULL FROM restock_orders
), per AS (SELECT table_name, k, count(*) AS c FROM t WHERE NOT nk GROUP BY 1, 2)
SELECT a.table_name, a.rows, a.null_keys, coalesce(b.duplicate_keys, 0) AS duplicate_keys,
       coalesce(b.extra_rows, 0) AS extra_rows
FROM (SELECT table_name, count(*) AS rows, count(*) FILTER (WHERE nk) AS null_keys FROM t GROUP BY 1) a
LEFT JOIN (SELECT table_name, count(*) FILTER (WHERE c > 1) AS duplicate_keys, sum(c - 1)::BIGINT AS extra_rows
           FROM per GROUP BY 1) b ON a.table_name = b.table_name
