-- Rows of each run date's file after same-day appends of unseen ids.
WITH t AS (
  SELECT *, min(run_id) OVER (PARTITION BY run_time, transaction_id) AS first_run,
         max(run_id) OVER (PARTITION BY run_time) AS last_run_id
  FROM run_transactions
)
SELECT run_time, transaction_id, unique_id, product_id, quantity, run_id, last_run_id
FROM t WHERE run_id = first_run
