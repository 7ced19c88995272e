-- Monthly revenue, orders and buying customers per segment and category from the order fact.
WITH lines AS (
  SELECT *, lower(trim(cust_type)) AS kind,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1 AND unique_id IS NOT NULL
), segs AS (
  SELECT 'cust1' AS kind, unique_id, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT 'cust2', unique_id, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust2 WHERE unique_id IS NOT NULL) WHERE rn = 1
)
SELECT s.segment_id, date_trunc('month', l.d)::DATE AS month, lower(trim(l.category)) AS category,
       sum(l.unit_price * l.quantity) AS revenue, count(DISTINCT l.transaction_id) AS orders,
       count(DISTINCT l.kind || '|' || l.unique_id::VARCHAR) AS customers
FROM lines l JOIN segs s ON s.kind = l.kind AND s.unique_id = l.unique_id
WHERE l.d IS NOT NULL
GROUP BY 1, 2, 3
