-- Lines and revenue of every run by what became of them.
WITH known AS (
  SELECT DISTINCT 'cust1' AS kind, unique_id FROM run_cust1 WHERE unique_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'cust2', unique_id FROM run_cust2 WHERE unique_id IS NOT NULL
), rows AS (
  SELECT t.*, unit_price * quantity AS value, k.unique_id IS NOT NULL AS found
  FROM run_transactions t LEFT JOIN known k ON k.kind = lower(trim(t.cust_type)) AND k.unique_id = t.unique_id
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, found ORDER BY run_time, run_id, value DESC NULLS LAST) AS n FROM rows)
SELECT run_id, CASE WHEN unique_id IS NULL THEN 'no_customer' WHEN NOT found THEN 'unknown_customer'
                    WHEN n = 1 THEN 'loaded' ELSE 'repeated' END AS outcome,
       count(*) AS lines, coalesce(sum(value), 0) AS revenue
FROM numbered GROUP BY 1, 2
