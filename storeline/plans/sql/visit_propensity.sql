-- Visit probability per customer and day of month.
WITH lines AS (
  SELECT *, CASE WHEN lower(trim(cust_type)) = 'cust1' THEN 'Cust1' WHEN lower(trim(cust_type)) = 'cust2' THEN 'Cust2' END AS kind,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1
), c1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust1 WHERE unique_id IS NOT NULL) WHERE rn = 1),
c2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn FROM run_cust2 WHERE unique_id IS NOT NULL) WHERE rn = 1),
cnt AS (
  SELECT s.segment_id, day(l.d)::INT AS dom, count(*) AS n
  FROM lines l JOIN c2 s ON l.kind = 'Cust2' AND s.unique_id = l.unique_id
  WHERE l.d IS NOT NULL GROUP BY 1, 2
), peaks AS (
  SELECT segment_id, dom FROM (SELECT *, row_number() OVER (PARTITION BY segment_id ORDER BY n DESC, dom) AS r FROM cnt) WHERE r <= 7
), days AS (SELECT i::INT AS day_of_month FROM range(1, 32) t(i))
SELECT 'cust1' AS kind, c1.unique_id, d.day_of_month, c1.visit_prob AS propensity FROM c1 CROSS JOIN days d
UNION ALL
SELECT 'cust2', c2.unique_id, d.day_of_month,
       CASE WHEN EXISTS (SELECT 1 FROM peaks p WHERE p.segment_id IS NOT DISTINCT FROM c2.segment_id AND p.dom = d.day_of_month)
            THEN 0.8 ELSE 0.3 END
FROM c2 CROSS JOIN days d
