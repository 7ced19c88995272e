-- Own or segment spend model per customer, with its sample size, mean and bandwidth.
WITH lines AS (
  SELECT *, CASE WHEN lower(trim(cust_type)) = 'cust1' THEN 'Cust1' WHEN lower(trim(cust_type)) = 'cust2' THEN 'Cust2'
                 ELSE trim(cust_type) END AS kind, unit_price * quantity AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1 AND unique_id IS NOT NULL
), segs AS (
  SELECT 'Cust1' AS kind, unique_id, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT 'Cust2', unique_id, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust2 WHERE unique_id IS NOT NULL) WHERE rn = 1
), own AS (
  SELECT kind, unique_id, count(DISTINCT lower(trim(category))) AS categories, count(v) AS n,
         avg(v) AS mean, stddev_samp(v) AS sd
  FROM lines GROUP BY 1, 2
), seg AS (
  SELECT l.kind, s.segment_id, count(l.v) AS n, avg(l.v) AS mean, stddev_samp(l.v) AS sd
  FROM lines l JOIN segs s ON s.kind = l.kind AND s.unique_id = l.unique_id
  WHERE s.segment_id IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT o.*, s.segment_id, g.n AS gn, g.mean AS gmean, g.sd AS gsd
  FROM own o LEFT JOIN segs s ON s.kind = o.kind AND s.unique_id = o.unique_id
  LEFT JOIN seg g ON g.kind = o.kind AND g.segment_id = s.segment_id
)
SELECT kind AS cust_type, unique_id, segment_id, categories,
       CASE WHEN categories >= 5 THEN 'own' ELSE 'segment' END AS model,
       CASE WHEN categories >= 5 THEN n ELSE gn END AS n,
       CASE WHEN categories >= 5 THEN mean ELSE gmean END AS mean,
       CASE WHEN categories >= 5 THEN pow(n, -0.2) * sd ELSE pow(gn, -0.2) * gsd END AS bandwidth
FROM j
