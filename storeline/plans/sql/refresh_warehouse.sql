WITH newest AS (
  SELECT max(run_time) AS day FROM (
    SELECT run_time FROM run_cust1 UNION ALL SELECT run_time FROM run_cust2
    UNION ALL SELECT run_time FROM run_products UNION ALL SELECT run_time FROM run_transactions)
),
customers AS (
  SELECT 'cust1' AS kind, unique_id, run_time FROM run_cust1 WHERE unique_id IS NOT NULL
  UNION ALL
  SELECT 'cust2', unique_id, run_time FROM run_cust2 WHERE unique_id IS NOT NULL
),
first_seen AS (SELECT kind, unique_id, min(run_time) AS since FROM customers GROUP BY ALL),
lines AS (
  SELECT t.transaction_id, t.run_time
  FROM run_transactions t
  JOIN first_seen c ON c.kind = lower(trim(t.cust_type)) AND c.unique_id = t.unique_id AND c.since <= t.run_time
  WHERE t.transaction_id IS NOT NULL
),
keys AS (
  SELECT kind AS table_name, kind || unique_id AS k, run_time FROM customers
  UNION ALL SELECT 'customers_lookup', kind || ':' || unique_id, run_time FROM customers
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), run_time FROM run_products WHERE product_id IS NOT NULL
  UNION ALL SELECT 'transactions', CAST(transaction_id AS VARCHAR), run_time FROM lines
  UNION ALL SELECT 'fct_order', CAST(transaction_id AS VARCHAR), run_time FROM lines
),
per_key AS (
  SELECT table_name, k, bool_or(run_time < day) AS held, bool_or(run_time = day) AS exported
  FROM keys, newest GROUP BY ALL
)
SELECT table_name,
       count(*) FILTER (held) AS rows_before,
       count(*) FILTER (exported AND NOT held) AS inserted,
       CASE WHEN table_name IN ('transactions', 'fct_order') THEN 0
            ELSE count(*) FILTER (exported AND held) END AS updated,
       count(*) AS rows_after
FROM per_key GROUP BY table_name
