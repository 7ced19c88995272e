-- Rows of deleted customers up to their latest deletion, by table.
WITH gone AS (
  SELECT lower(trim(cust_type)) AS kind, unique_id AS id, max(deleted_on) AS until
  FROM customer_deletions WHERE unique_id IS NOT NULL GROUP BY 1, 2
), rows AS (
  SELECT 'run_cust1' AS table_name, 'cust1' AS kind, unique_id AS id, run_time FROM run_cust1
  UNION ALL SELECT 'run_cust2', 'cust2', unique_id, run_time FROM run_cust2
  UNION ALL SELECT 'saved_customers', lower(trim(cust_type)), unique_id, run_time FROM saved_customers
  UNION ALL SELECT 'run_transactions', lower(trim(cust_type)), unique_id, run_time FROM run_transactions
), counts AS (
  SELECT table_name, count(*) AS n, count(g.id) AS hit
  FROM rows r LEFT JOIN gone g ON g.kind = r.kind AND g.id = r.id AND strptime(run_time, '%Y%m%d')::DATE <= until GROUP BY 1)
SELECT table_name, n AS rows_before, CASE WHEN table_name <> 'run_transactions' THEN hit ELSE 0 END AS erased,
       CASE WHEN table_name = 'run_transactions' THEN hit ELSE 0 END AS anonymised,
       n - CASE WHEN table_name <> 'run_transactions' THEN hit ELSE 0 END AS rows_after
FROM counts
