-- products dimension after applying every run's export as a type-1 upsert.
SELECT product_id, category, unit_price, stock, lead_days, ordering_cost, holding_cost_per_unit,
       EOQ AS eoq, run_id, first_run_id
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run_time DESC, run_id DESC) AS rn,
             arg_min(run_id, (run_time, run_id)) OVER (PARTITION BY product_id) AS first_run_id
      FROM run_products WHERE product_id IS NOT NULL)
WHERE rn = 1
