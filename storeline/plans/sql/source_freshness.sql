-- Age of the newest run per run table against 2026-01-01 00:00 UTC.
WITH n AS (
  SELECT 'run_transactions' AS table_name, max(run_time) AS t FROM run_transactions
  UNION ALL SELECT 'run_cust1', max(run_time) FROM run_cust1
  UNION ALL SELECT 'run_cust2', max(run_time) FROM run_cust2
  UNION ALL SELECT 'run_products', max(run_time) FROM run_products
), a AS (
  SELECT table_name, strptime(t, '%Y%m%d') AS newest,
         epoch(TIMESTAMP '2026-01-01 00:00:00' - strptime(t, '%Y%m%d')) / 3600.0 AS age_hours FROM n
)
SELECT table_name, newest, age_hours,
       CASE WHEN age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
