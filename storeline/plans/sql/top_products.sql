-- Top 20 products by revenue in the loaded warehouse; unsold products count with zero.
WITH lines AS (
  SELECT *, lower(trim(cust_type)) AS kind FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
    FROM run_transactions) WHERE rn = 1 AND unique_id IS NOT NULL
), loaded AS (
  SELECT l.* FROM lines l WHERE (l.kind = 'cust1' AND l.unique_id IN (SELECT unique_id FROM run_cust1 WHERE unique_id IS NOT NULL))
                             OR (l.kind = 'cust2' AND l.unique_id IN (SELECT unique_id FROM run_cust2 WHERE unique_id IS NOT NULL))
), p AS (
  SELECT product_id, category FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run_time DESC, run_id DESC) AS rn
                                    FROM run_products WHERE product_id IS NOT NULL) WHERE rn = 1
), r AS (SELECT product_id, sum(unit_price * quantity) AS rev FROM loaded WHERE product_id IS NOT NULL GROUP BY 1),
t AS (SELECT p.product_id, p.category, coalesce(r.rev, 0) AS total_sum FROM p LEFT JOIN r USING (product_id))
SELECT rank, product_id, category, total_sum FROM (
  SELECT *, row_number() OVER (ORDER BY total_sum DESC, product_id)::INT AS rank FROM t) WHERE rank <= 20
