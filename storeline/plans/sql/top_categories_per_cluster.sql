-- The two leading categories by line count per customer kind and segment.
WITH lines AS (
  SELECT *, CASE WHEN lower(trim(cust_type)) = 'cust1' THEN 'Cust1' WHEN lower(trim(cust_type)) = 'cust2' THEN 'Cust2' END AS kind
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), segs AS (
  SELECT 'Cust1' AS kind, unique_id, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT 'Cust2', unique_id, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust2 WHERE unique_id IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT l.kind, s.segment_id, lower(trim(l.category)) AS category, count(*) AS n
  FROM lines l JOIN segs s ON s.kind = l.kind AND s.unique_id = l.unique_id
  WHERE l.category IS NOT NULL GROUP BY 1, 2, 3
), r AS (SELECT *, row_number() OVER (PARTITION BY kind, segment_id ORDER BY n DESC, category COLLATE "C") AS rk FROM c)
SELECT kind, segment_id, list(category ORDER BY rk) AS top FROM r WHERE rk <= 2 GROUP BY 1, 2
