-- Lower and upper age of each band label, with its row count.
WITH b AS (SELECT age, count(*) AS rows, regexp_extract_all(age, '[0-9]+') AS nums
           FROM shopper_purchases GROUP BY age)
SELECT age,
       CASE WHEN len(nums) >= 1 THEN nums[1]::INT END AS age_low,
       CASE WHEN len(nums) >= 2 THEN nums[2]::INT WHEN len(nums) = 1 THEN 80 END AS age_high,
       rows
FROM b
