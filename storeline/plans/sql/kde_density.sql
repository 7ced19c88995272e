-- Gaussian kernel density of visit_prob per segment on a 200-point grid.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn
                 FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1 AND visit_prob IS NOT NULL
), f AS (
  SELECT segment_id, count(*) AS n, min(visit_prob) AS lo, max(visit_prob) AS hi,
         pow(count(*), -0.2) * stddev_samp(visit_prob) AS h
  FROM c GROUP BY 1
), g AS (
  SELECT f.*, i::INT AS i, lo + i * (hi - lo) / 199 AS x FROM f CROSS JOIN range(0, 200) r(i) WHERE h > 0
)
SELECT g.segment_id, g.i, g.x,
       sum(exp(-pow((g.x - c.visit_prob) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN c ON c.segment_id IS NOT DISTINCT FROM g.segment_id
GROUP BY g.segment_id, g.i, g.x, g.n, g.h
