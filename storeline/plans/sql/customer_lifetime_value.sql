-- Revenue to date, orders, units, first and last purchase per customer (as of 2026-01-01).
WITH lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
)
SELECT CASE WHEN lower(trim(cust_type)) = 'cust1' THEN 'Cust1'
            WHEN lower(trim(cust_type)) = 'cust2' THEN 'Cust2' ELSE trim(cust_type) END AS cust_type,
       unique_id, sum(unit_price * quantity) AS revenue, count(DISTINCT transaction_id) AS orders,
       sum(quantity)::BIGINT AS units, min(d) AS first_purchase, max(d) AS last_purchase
FROM lines WHERE unique_id IS NOT NULL AND d <= DATE '2026-01-01'
GROUP BY 1, 2
