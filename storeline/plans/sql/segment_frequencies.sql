-- P(value | segment) of each cust1 attribute over its full value domain.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn
                 FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1
), long AS (
  UNPIVOT (SELECT segment_id, gender, city_category, stay_in_current_city_years, marital_status FROM c)
  ON gender, city_category, stay_in_current_city_years, marital_status INTO NAME column_name VALUE value
), dom AS (SELECT DISTINCT column_name, value FROM long),
segs AS (SELECT DISTINCT segment_id FROM c),
cnt AS (SELECT segment_id, column_name, value, count(*) AS n FROM long GROUP BY ALL),
grid AS (
  SELECT s.segment_id, d.column_name, d.value, coalesce(n.n, 0) AS n
  FROM segs s CROSS JOIN dom d
  LEFT JOIN cnt n ON n.segment_id IS NOT DISTINCT FROM s.segment_id AND n.column_name = d.column_name AND n.value = d.value
)
SELECT segment_id, column_name, value,
       CASE WHEN sum(n) OVER (PARTITION BY segment_id, column_name) > 0
            THEN n / sum(n) OVER (PARTITION BY segment_id, column_name) END AS probability
FROM grid
