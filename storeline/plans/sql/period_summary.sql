-- One row over the whole sales period.
WITH lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d, lower(trim(cust_type)) AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), a AS (
  SELECT min(d) AS first_date, max(d) AS last_date,
         sum(CASE WHEN t = 'cust1' THEN unit_price * quantity END) AS cust1_sales,
         sum(CASE WHEN t = 'cust2' THEN unit_price * quantity END) AS cust2_sales,
         sum(unit_price * quantity) AS all_sales, sum(quantity)::BIGINT AS units
  FROM lines WHERE d IS NOT NULL
)
SELECT coalesce(datediff('day', first_date, last_date) + 1, 0)::INT AS days, first_date, last_date,
       (SELECT count(DISTINCT unique_id) FROM run_cust1) AS cust1_customers,
       (SELECT count(DISTINCT unique_id) FROM run_cust2) AS cust2_customers,
       cust1_sales, cust2_sales, units,
       all_sales / (datediff('day', first_date, last_date) + 1) AS mean_daily_sales
FROM a
