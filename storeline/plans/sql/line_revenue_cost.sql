-- Each distinct line with revenue and cost from the product master.
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
                 FROM run_transactions) WHERE rn = 1
), master AS (SELECT DISTINCT product_id, product_cost FROM product_master)
SELECT l.transaction_id, l.product_id, l.quantity, l.quantity * l.unit_price AS revenue,
       l.quantity * m.product_cost AS cost
FROM lines l LEFT JOIN master m ON l.product_id = m.product_id
