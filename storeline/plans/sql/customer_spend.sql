-- Purchase value, line count and units per customer over all time.
WITH lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
    FROM run_transactions) WHERE rn = 1
)
SELECT CASE WHEN lower(trim(cust_type)) = 'cust1' THEN 'Cust1'
            WHEN lower(trim(cust_type)) = 'cust2' THEN 'Cust2' ELSE cust_type END AS cust_type,
       unique_id,
       coalesce(sum(unit_price * quantity), 0) AS purchase_value,
       count(*) AS purchase_count,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM lines WHERE unique_id IS NOT NULL
GROUP BY 1, 2
