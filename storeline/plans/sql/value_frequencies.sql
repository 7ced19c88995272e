-- Row count and share of each value of each demographic column.
WITH long AS (
  UNPIVOT (SELECT gender, age, occupation::VARCHAR AS occupation, city_category, stay_in_current_city_years,
                  marital_status::VARCHAR AS marital_status, product_category::VARCHAR AS product_category
           FROM shopper_purchases)
  ON gender, age, occupation, city_category, stay_in_current_city_years, marital_status, product_category
  INTO NAME column_name VALUE value
), c AS (SELECT column_name, value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, rows, rows / sum(rows) OVER (PARTITION BY column_name) AS share FROM c
