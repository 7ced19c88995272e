-- Line counts per segment and category for cust1 and cust2 customers side by side.
WITH lines AS (
  SELECT *, CASE WHEN lower(trim(cust_type)) = 'cust1' THEN 'Cust1' WHEN lower(trim(cust_type)) = 'cust2' THEN 'Cust2' END AS kind
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), segs AS (
  SELECT 'Cust1' AS kind, unique_id, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT 'Cust2', unique_id, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust2 WHERE unique_id IS NOT NULL) WHERE rn = 1
)
SELECT s.segment_id, lower(trim(l.category)) AS category,
       count(*) FILTER (WHERE l.kind = 'Cust1') AS cust1_lines,
       count(*) FILTER (WHERE l.kind = 'Cust2') AS cust2_lines
FROM lines l JOIN segs s ON s.kind = l.kind AND s.unique_id = l.unique_id
GROUP BY 1, 2
