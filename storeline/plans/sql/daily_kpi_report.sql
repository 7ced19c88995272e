-- Daily report: sales per type, average purchase per type, cumulative sales, populations.
WITH lines AS (
  SELECT *, unit_price * quantity AS v, lower(trim(cust_type)) AS t,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), dated AS (SELECT * FROM lines WHERE d IS NOT NULL),
cal AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS current_date_ FROM dated),
pops AS (SELECT (SELECT count(DISTINCT unique_id) FROM run_cust1) AS total_cust1,
                (SELECT count(DISTINCT unique_id) FROM run_cust2) AS total_cust2,
                (SELECT count(DISTINCT product_id) FROM run_products) AS total_products),
sales AS (
  SELECT d, coalesce(sum(v), 0) AS day_total, coalesce(sum(v::DECIMAL(38, 6)), 0) AS day_exact,
         coalesce(sum(CASE WHEN t = 'cust1' THEN v END), 0) AS cust1_sales,
         coalesce(sum(CASE WHEN t = 'cust2' THEN v END), 0) AS cust2_sales
  FROM dated GROUP BY d
), means AS (
  SELECT d, sum(CASE WHEN t = 'cust1' THEN m END) AS s1, sum(CASE WHEN t = 'cust2' THEN m END) AS s2
  FROM (SELECT d, t, unique_id, avg(v) AS m FROM dated
        WHERE v IS NOT NULL AND t IN ('cust1', 'cust2') AND unique_id IS NOT NULL GROUP BY 1, 2, 3)
  GROUP BY d
)
SELECT (row_number() OVER (ORDER BY c.current_date_))::INT AS step, c.current_date_ AS "current_date",
       sum(coalesce(s.day_total, 0)) OVER (ORDER BY c.current_date_ ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_cumulative_sales,
       coalesce(s.cust1_sales, 0) AS cust1_sales,
       coalesce(CASE WHEN p.total_cust1 > 0 THEN m.s1 / p.total_cust1 END, 0) AS avg_purchase_cust1,
       coalesce(s.cust2_sales, 0) AS cust2_sales,
       coalesce(CASE WHEN p.total_cust2 > 0 THEN m.s2 / p.total_cust2 END, 0) AS avg_purchase_cust2,
       trunc(coalesce(s.day_exact, 0))::BIGINT AS total_daily_purchase,
       p.total_cust1, p.total_cust2, p.total_products
FROM cal c LEFT JOIN sales s ON s.d = c.current_date_ LEFT JOIN means m ON m.d = c.current_date_ CROSS JOIN pops p
