-- Requests filled in (date, transaction_id) order from each product's opening stock.
WITH lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), opening AS (
  SELECT product_id, coalesce(stock, 0) AS opening FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run_time, run_id) AS rn
    FROM run_products WHERE product_id IS NOT NULL) WHERE rn = 1
), req AS (
  SELECT transaction_id, product_id, quantity, d,
         coalesce(sum(quantity) OVER (PARTITION BY product_id ORDER BY d, transaction_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM lines WHERE product_id IS NOT NULL AND quantity > 0 AND d IS NOT NULL
)
SELECT r.transaction_id, r.product_id, r.quantity AS requested,
       least(r.quantity, greatest(0, coalesce(o.opening, 0) - r.before))::INT AS filled,
       (r.quantity - least(r.quantity, greatest(0, coalesce(o.opening, 0) - r.before)))::INT AS unfilled
FROM req r LEFT JOIN opening o ON o.product_id = r.product_id
