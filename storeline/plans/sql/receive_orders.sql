-- Restock units received and still open per product on 2025-07-01.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn FROM restock_orders) WHERE rn = 1
    AND placed_on <= DATE '2025-07-01'
)
SELECT product_id,
       count(*) FILTER (WHERE arrives_on <= DATE '2025-07-01') AS received_orders,
       coalesce(sum(quantity) FILTER (WHERE arrives_on <= DATE '2025-07-01'), 0)::BIGINT AS received_units,
       count(*) FILTER (WHERE arrives_on IS NULL OR arrives_on > DATE '2025-07-01') AS open_orders,
       coalesce(sum(quantity) FILTER (WHERE arrives_on IS NULL OR arrives_on > DATE '2025-07-01'), 0)::BIGINT AS open_units
FROM o GROUP BY product_id
