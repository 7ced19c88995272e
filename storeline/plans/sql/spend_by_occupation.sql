-- Mean spend per shopper of each occupation; a shopper counts under its lowest occupation.
WITH users AS (SELECT user_id, min(occupation) AS occupation, coalesce(sum(purchase), 0) AS spend FROM shopper_purchases GROUP BY 1)
SELECT occupation, count(*) AS users, avg(spend) AS mean_spend,
       row_number() OVER (ORDER BY avg(spend) DESC, occupation) AS rank
FROM users GROUP BY 1
