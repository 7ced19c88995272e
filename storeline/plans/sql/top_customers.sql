-- Top 20 customers of each kind by lifetime spend in the loaded warehouse.
WITH lines AS (
  SELECT *, lower(trim(cust_type)) AS kind FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
    FROM run_transactions) WHERE rn = 1 AND unique_id IS NOT NULL
), c AS (
  SELECT DISTINCT 'cust1' AS kind, unique_id FROM run_cust1 WHERE unique_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'cust2', unique_id FROM run_cust2 WHERE unique_id IS NOT NULL
), s AS (SELECT kind, unique_id, sum(unit_price * quantity) AS total FROM lines GROUP BY 1, 2),
t AS (SELECT c.kind, c.unique_id, coalesce(s.total, 0) AS total_sum FROM c LEFT JOIN s USING (kind, unique_id))
SELECT kind, rank, unique_id, total_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY total_sum DESC, unique_id)::INT AS rank FROM t)
WHERE rank <= 20
