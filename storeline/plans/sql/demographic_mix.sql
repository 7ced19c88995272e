-- Users and share per demographic label, each user decoded to its smallest value.
WITH u AS (
  SELECT user_id, min(gender COLLATE "C") AS gender, min(age COLLATE "C") AS age,
         min(occupation::VARCHAR COLLATE "C") AS occupation, min(city_category COLLATE "C") AS city_category,
         min(stay_in_current_city_years COLLATE "C") AS stay_in_current_city_years,
         min(marital_status::VARCHAR COLLATE "C") AS marital_status
  FROM shopper_purchases GROUP BY user_id
), long AS (
  SELECT 'gender' AS attribute, coalesce(gender, 'unknown') AS label FROM u
  UNION ALL SELECT 'age', coalesce(age, 'unknown') FROM u
  UNION ALL SELECT 'occupation', coalesce(occupation, 'unknown') FROM u
  UNION ALL SELECT 'city_category', coalesce(city_category, 'unknown') FROM u
  UNION ALL SELECT 'stay_in_current_city_years', coalesce(stay_in_current_city_years, 'unknown') FROM u
  UNION ALL SELECT 'marital_status', coalesce(marital_status, 'unknown') FROM u
)
SELECT attribute, label, count(*) AS users, count(*) / (SELECT count(*) FROM u) AS share FROM long GROUP BY 1, 2
