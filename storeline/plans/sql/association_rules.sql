-- Pairs of categories in one customer's purchases of a day.
WITH held AS (
  SELECT DISTINCT kind, unique_id, d, category FROM (
    SELECT lower(trim(cust_type)) AS kind, unique_id, lower(trim(category)) AS category,
      CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}(\.0)?') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
           WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
      END AS d
    FROM run_transactions)
  WHERE d IS NOT NULL AND unique_id IS NOT NULL
), total AS (SELECT count(DISTINCT (kind, unique_id, d)) AS n FROM held),
single AS (SELECT category, count(*) AS n FROM held GROUP BY 1),
pairs AS (
  SELECT a.category AS antecedent, b.category AS consequent, count(*) AS baskets
  FROM held a JOIN held b ON a.kind = b.kind AND a.unique_id = b.unique_id AND a.d = b.d AND a.category <> b.category
  GROUP BY 1, 2)
SELECT antecedent, consequent, baskets, baskets / t.n AS support, baskets / a.n AS confidence,
       (baskets / a.n) / (c.n / t.n) AS lift
FROM pairs JOIN single a ON a.category = antecedent JOIN single c ON c.category = consequent CROSS JOIN total t
