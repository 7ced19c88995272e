-- Invoice product lines matched to shopper categories by standardised mean spend.
WITH a AS (
  SELECT lower(trim(product_line)) AS cat, avg(unit_price * quantity) AS m FROM store_invoices
  WHERE product_line IS NOT NULL AND unit_price * quantity IS NOT NULL GROUP BY 1
), b AS (
  SELECT product_category::VARCHAR AS cat, avg(purchase) AS m FROM shopper_purchases
  WHERE product_category IS NOT NULL AND purchase IS NOT NULL GROUP BY 1
), za AS (SELECT cat, CASE WHEN stddev_pop(m) OVER () = 0 THEN 0 ELSE (m - avg(m) OVER ()) / stddev_pop(m) OVER () END AS z FROM a),
zb AS (SELECT cat, CASE WHEN stddev_pop(m) OVER () = 0 THEN 0 ELSE (m - avg(m) OVER ()) / stddev_pop(m) OVER () END AS z FROM b),
best AS (
  SELECT za.cat AS a_category, arg_min(zb.cat, (abs(za.z - zb.z), zb.cat COLLATE "C")) AS b_category,
         min(abs(za.z - zb.z)) AS distance
  FROM za CROSS JOIN zb GROUP BY 1
)
SELECT a_category, b_category, distance, sum(distance) OVER () AS total_distance FROM best
