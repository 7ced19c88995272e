-- Newest loaded transactions since 2025-01-01 (a year before 2026-01-01), with order value.
WITH lines AS (
  SELECT *, lower(trim(cust_type)) AS kind,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1 AND unique_id IS NOT NULL
), loaded AS (
  SELECT l.* FROM lines l WHERE (l.kind = 'cust1' AND l.unique_id IN (SELECT unique_id FROM run_cust1 WHERE unique_id IS NOT NULL))
                             OR (l.kind = 'cust2' AND l.unique_id IN (SELECT unique_id FROM run_cust2 WHERE unique_id IS NOT NULL))
)
SELECT transaction_id, d AS date_purchased, category, unit_price, quantity, unit_price * quantity AS order_value
FROM loaded WHERE d >= DATE '2025-01-01'
ORDER BY d DESC, transaction_id DESC LIMIT 50
