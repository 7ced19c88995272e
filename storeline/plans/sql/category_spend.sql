-- Revenue and share of the month's revenue per category and month.
WITH lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), per AS (
  SELECT date_trunc('month', d)::DATE AS month, lower(trim(category)) AS category,
         coalesce(sum(unit_price * quantity), 0) AS revenue
  FROM lines WHERE d IS NOT NULL GROUP BY 1, 2
)
SELECT month, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY month) END AS share
FROM per
