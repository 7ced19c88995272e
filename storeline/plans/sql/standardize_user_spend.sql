-- z-score of each user's total spend with the population deviation.
WITH s AS (SELECT user_id, coalesce(sum(purchase), 0) AS spend FROM shopper_purchases GROUP BY 1),
st AS (SELECT avg(spend) AS mu, stddev_pop(spend) AS sd FROM s)
SELECT user_id, spend, CASE WHEN sd = 0 THEN 0 ELSE (spend - mu) / sd END AS z FROM s, st
