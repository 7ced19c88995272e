-- Versions of every customer's segment with the lines bought while each held.
WITH exports AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, unique_id, run_time ORDER BY run_id DESC, segment_id DESC NULLS LAST) AS rn
    FROM (SELECT 'cust1' AS kind, unique_id, segment_id, run_id, run_time FROM run_cust1
          UNION ALL SELECT 'cust2', unique_id, segment_id, run_id, run_time FROM run_cust2) WHERE unique_id IS NOT NULL)
  WHERE rn = 1
), marked AS (
  SELECT *, row_number() OVER w AS i, lag(segment_id) OVER w AS previous FROM exports
  WINDOW w AS (PARTITION BY kind, unique_id ORDER BY run_time)
), versions AS (
  SELECT kind, unique_id, segment_id, i, strptime(run_time, '%Y%m%d')::DATE AS valid_from,
    lead(strptime(run_time, '%Y%m%d')::DATE) OVER (PARTITION BY kind, unique_id ORDER BY run_time) AS valid_to
  FROM marked WHERE i = 1 OR segment_id IS DISTINCT FROM previous
), lines AS (
  SELECT *, lower(trim(cust_type)) AS kind,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}(\.0)?') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
    END AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
        FROM run_transactions) WHERE rn = 1)
SELECT v.kind, v.unique_id, valid_from, valid_to, v.segment_id, count(d) AS lines, coalesce(sum(unit_price * quantity), 0) AS revenue
FROM versions v LEFT JOIN lines l ON l.kind = v.kind AND l.unique_id = v.unique_id AND (i = 1 OR d >= valid_from)
  AND (valid_to IS NULL OR d < valid_to) AND d IS NOT NULL
GROUP BY v.kind, v.unique_id, valid_from, valid_to, v.segment_id
