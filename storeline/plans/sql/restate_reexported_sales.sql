-- Equal purchases are real as often as the run that holds most of them has them.
WITH rows AS (
  SELECT lower(trim(cust_type)) AS kind, unique_id, product_id, unit_price, quantity, transaction_id, run_id,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS day
  FROM run_transactions
), total AS (
  SELECT kind, unique_id, product_id, unit_price, quantity, day, count(DISTINCT transaction_id) AS n
  FROM rows WHERE day IS NOT NULL GROUP BY ALL
), by_run AS (
  SELECT kind, unique_id, product_id, unit_price, quantity, day, run_id, count(DISTINCT transaction_id) AS n
  FROM rows WHERE day IS NOT NULL GROUP BY ALL
), most AS (
  SELECT kind, unique_id, product_id, unit_price, quantity, day, max(n) AS most
  FROM by_run WHERE kind IS NOT NULL GROUP BY kind, unique_id, product_id, unit_price, quantity, day
)
SELECT t.day, sum(t.n)::BIGINT AS lines, sum(t.n - coalesce(m.most, t.n))::BIGINT AS reexported_lines,
       sum(coalesce(t.unit_price * t.quantity, 0) * t.n) AS revenue,
       sum(coalesce(t.unit_price * t.quantity, 0) * coalesce(m.most, t.n)) AS net_revenue
FROM total t LEFT JOIN most m USING (kind, unique_id, product_id, unit_price, quantity, day)
GROUP BY t.day
