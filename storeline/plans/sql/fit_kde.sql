-- Sample size, mean, deviation and Scott bandwidth per segment and numeric column.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn
                 FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1
), long AS (
  SELECT segment_id, 'age' AS column_name, age::DOUBLE AS v FROM c WHERE age IS NOT NULL
  UNION ALL SELECT segment_id, 'visit_prob', visit_prob FROM c WHERE visit_prob IS NOT NULL
), a AS (SELECT segment_id, column_name, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std FROM long GROUP BY 1, 2)
SELECT *, CASE WHEN std > 0 THEN pow(n, -0.2) * std END AS bandwidth FROM a
