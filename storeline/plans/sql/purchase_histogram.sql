-- Thirty equal-width bins of purchase amounts, raw and log1p.
WITH v AS (
  SELECT 'raw' AS scale, purchase AS x FROM shopper_purchases WHERE purchase IS NOT NULL
  UNION ALL SELECT 'log', ln(1 + purchase) FROM shopper_purchases WHERE purchase IS NOT NULL
), st AS (SELECT scale, min(x) AS lo, max(x) AS hi, count(*) AS total FROM v GROUP BY 1),
b AS (
  SELECT v.scale, CASE WHEN st.hi = st.lo THEN 1 ELSE least(floor((v.x - st.lo) / ((st.hi - st.lo) / 30))::INT + 1, 30) END AS bin
  FROM v JOIN st USING (scale)
), c AS (SELECT scale, bin, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT st.*, i AS bin FROM st CROSS JOIN range(1, 31) r(i))
SELECT g.scale, g.bin::INT AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 30 AS lo, g.lo + g.bin * (g.hi - g.lo) / 30 AS hi,
       coalesce(c.n, 0) AS count,
       CASE WHEN g.hi > g.lo THEN coalesce(c.n, 0) / (g.total * (g.hi - g.lo) / 30) END AS density
FROM g LEFT JOIN c ON c.scale = g.scale AND c.bin = g.bin
