-- Revenue per product and calendar day, zero on idle days, with lifetime totals.
WITH lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), cal AS (
  SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS sale_date
  FROM lines WHERE d IS NOT NULL
), prods AS (SELECT DISTINCT product_id FROM run_products WHERE product_id IS NOT NULL),
daily AS (
  SELECT product_id, d AS sale_date, sum(unit_price * quantity) AS rev
  FROM lines WHERE d IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
), grid AS (
  SELECT p.product_id, c.sale_date, coalesce(dl.rev, 0) AS revenue
  FROM prods p CROSS JOIN cal c LEFT JOIN daily dl ON dl.product_id = p.product_id AND dl.sale_date = c.sale_date
)
SELECT product_id, sale_date, revenue, sum(revenue) OVER (PARTITION BY product_id) AS lifetime_revenue
FROM grid
