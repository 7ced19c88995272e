-- Stock, demand and one open order of every product, walked day by day.
WITH RECURSIVE lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), span AS (SELECT min(d) AS a, max(d) AS b FROM lines),
sold AS (SELECT product_id, d, coalesce(sum(quantity), 0)::BIGINT AS n FROM lines WHERE d IS NOT NULL GROUP BY 1, 2),
terms AS (
  SELECT product_id,
    coalesce(arg_min(stock, (run_time, run_id, stock)) FILTER (stock IS NOT NULL), 0)::BIGINT AS opening,
    arg_min("EOQ", (run_time, run_id, "EOQ")) FILTER ("EOQ" IS NOT NULL) AS eoq,
    arg_min(lead_days, (run_time, run_id, lead_days)) FILTER (lead_days IS NOT NULL) AS lead
  FROM run_products WHERE product_id IS NOT NULL GROUP BY 1
), walk AS (
  SELECT product_id, eoq, lead, (SELECT a FROM span) - 1 AS day, opening AS stock, NULL::DATE AS due, 0::BIGINT AS coming,
         0::BIGINT AS demand, 0::BIGINT AS sold, 0 AS outs, 0 AS orders, 0::BIGINT AS ordered
  FROM terms
  UNION ALL
  SELECT product_id, eoq, lead, today, kept + arrived, CASE WHEN new_due <= today THEN NULL ELSE new_due END, new_coming,
         demand + want, sold + want - short, outs + (kept + arrived = 0)::INT, orders + places::INT,
         ordered + CASE WHEN places THEN size ELSE 0 END
  FROM (
    SELECT *, CASE WHEN new_due <= today THEN new_coming ELSE 0 END AS arrived
    FROM (
      SELECT *, CASE WHEN places THEN today + lead ELSE due END AS new_due, CASE WHEN places THEN size ELSE coming END AS new_coming
      FROM (
        SELECT *, coalesce(due IS NULL AND lead IS NOT NULL AND kept < eoq / 2, false) AS places, greatest(floor(eoq), 50)::BIGINT AS size
        FROM (
          SELECT w.*, w.day + 1 AS today, coalesce(s.n, 0) AS want, greatest(w.stock - coalesce(s.n, 0), 0) AS kept,
                 greatest(coalesce(s.n, 0) - w.stock, 0) AS short
          FROM walk w LEFT JOIN sold s ON s.product_id = w.product_id AND s.d = w.day + 1
          WHERE w.day < (SELECT b FROM span)))))
)
SELECT product_id, demand, sold, demand - sold AS lost, outs AS stockout_days, orders, ordered, stock AS closing
FROM walk WHERE day = (SELECT b FROM span)
