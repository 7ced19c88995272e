-- Share of customers per stored segment, segments of two or fewer dropped.
WITH c AS (
  SELECT 'cust1' AS kind, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT 'cust2', segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust2 WHERE unique_id IS NOT NULL) WHERE rn = 1
), g AS (SELECT kind, segment_id, count(*) AS customers FROM c GROUP BY 1, 2 HAVING count(*) > 2)
SELECT kind, segment_id, customers, customers / sum(customers) OVER (PARTITION BY kind) AS weight FROM g
