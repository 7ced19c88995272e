-- Size, non-null count, sum and mean of age and visit_prob per stored segment.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn
                 FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1
), f AS (
  SELECT segment_id, 'age' AS feature, count(*) AS size, count(age) AS n, sum(age)::DOUBLE AS total FROM c GROUP BY 1
  UNION ALL SELECT segment_id, 'visit_prob', count(*), count(visit_prob), sum(visit_prob) FROM c GROUP BY 1
)
SELECT segment_id, feature, size, n, total, CASE WHEN n > 0 THEN total / n END AS mean FROM f
