-- Products to reorder on 2025-07-01.
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run_time DESC, run_id DESC) AS rn
                 FROM run_products
                 WHERE product_id IS NOT NULL AND strptime(run_time, '%Y%m%d')::DATE <= DATE '2025-07-01')
  WHERE rn = 1
), open_orders AS (
  SELECT DISTINCT product_id FROM restock_orders
  WHERE placed_on <= DATE '2025-07-01' AND (arrives_on IS NULL OR arrives_on > DATE '2025-07-01')
)
SELECT product_id, stock, EOQ AS eoq, greatest(floor(EOQ), 50)::INT AS order_quantity,
       (DATE '2025-07-01' + lead_days)::DATE AS due_date
FROM snap
WHERE stock IS NOT NULL AND EOQ IS NOT NULL AND stock < EOQ / 2
  AND product_id NOT IN (SELECT product_id FROM open_orders)
