-- The three busiest days of the month per customer kind and segment.
WITH lines AS (
  SELECT *, CASE WHEN lower(trim(cust_type)) = 'cust1' THEN 'Cust1' WHEN lower(trim(cust_type)) = 'cust2' THEN 'Cust2' END AS kind,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), segs AS (
  SELECT 'Cust1' AS kind, unique_id, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT 'Cust2', unique_id, segment_id FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust2 WHERE unique_id IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT l.kind, s.segment_id, day(l.d)::INT AS day_of_month, count(*) AS lines
  FROM lines l JOIN segs s ON s.kind = l.kind AND s.unique_id = l.unique_id
  WHERE l.d IS NOT NULL GROUP BY 1, 2, 3
), r AS (SELECT *, row_number() OVER (PARTITION BY kind, segment_id ORDER BY lines DESC, day_of_month)::INT AS rank FROM c)
SELECT kind, segment_id, rank, day_of_month, lines FROM r WHERE rank <= 3
