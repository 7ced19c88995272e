-- Products out of stock per day (closing stock by the same recursive walk as the ledger).
WITH RECURSIVE lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), orders AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn FROM restock_orders) WHERE rn = 1),
days AS (SELECT d FROM lines WHERE d IS NOT NULL UNION ALL SELECT arrives_on FROM orders WHERE arrives_on IS NOT NULL),
cal AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM days),
opening AS (
  SELECT product_id, coalesce(stock, 0)::BIGINT AS opening FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run_time, run_id) AS rn
    FROM run_products WHERE product_id IS NOT NULL) WHERE rn = 1
), sold AS (
  SELECT product_id, d AS day, coalesce(sum(quantity), 0)::BIGINT AS sold FROM lines
  WHERE d IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
), recv AS (
  SELECT product_id, arrives_on AS day, sum(quantity)::BIGINT AS received FROM orders
  WHERE arrives_on IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2
), grid AS (
  SELECT o.product_id, c.day, o.opening, coalesce(s.sold, 0) AS sold, coalesce(r.received, 0) AS received,
         row_number() OVER (PARTITION BY o.product_id ORDER BY c.day) AS i
  FROM opening o CROSS JOIN cal c
  LEFT JOIN sold s ON s.product_id = o.product_id AND s.day = c.day
  LEFT JOIN recv r ON r.product_id = o.product_id AND r.day = c.day
), walk AS (
  SELECT product_id, day, i, greatest(0, opening - sold) + received AS closing FROM grid WHERE i = 1
  UNION ALL
  SELECT g.product_id, g.day, g.i, greatest(0, w.closing - g.sold) + g.received
  FROM walk w JOIN grid g ON g.product_id = w.product_id AND g.i = w.i + 1
)
SELECT day, count(*) AS products, count(*) FILTER (WHERE closing = 0) AS stockout_count,
       (count(*) FILTER (WHERE closing = 0))::DOUBLE / count(*) AS stockout_rate
FROM walk GROUP BY day
