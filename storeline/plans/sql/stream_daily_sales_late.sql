-- Daily sales of distinct lines; those over 7 days before the latest date of earlier runs are late.
WITH dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS day
  FROM run_transactions
), runs AS (SELECT run_time, max(day) AS last_day FROM dated GROUP BY 1),
lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn FROM dated)
  WHERE rn = 1 AND day IS NOT NULL
), judged AS (
  SELECT l.*, coalesce(l.day < (SELECT max(last_day) FROM runs r WHERE r.run_time < l.run_time) - 7, false) AS late FROM lines l
)
SELECT day, CASE lower(trim(cust_type)) WHEN 'cust1' THEN 'Cust1' WHEN 'cust2' THEN 'Cust2' ELSE cust_type END AS cust_type,
       coalesce(sum(unit_price * quantity) FILTER (NOT late), 0) AS revenue,
       count(*) FILTER (NOT late) AS lines, count(*) FILTER (late) AS late_lines
FROM judged GROUP BY 1, 2
