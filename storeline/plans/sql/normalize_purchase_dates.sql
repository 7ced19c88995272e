-- Each line's date text as a date, an integer key and an MM/dd/yy label.
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_time, run_id) AS rn
                 FROM run_transactions) WHERE rn = 1
), p AS (
  SELECT transaction_id, date_purchased AS date_text,
    CASE WHEN regexp_full_match(date_purchased, '[0-9]{8}') THEN try_strptime(date_purchased, '%Y%m%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_purchased, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date_purchased, '[0-9]{8}\.0') THEN try_strptime(left(date_purchased, 8), '%Y%m%d')::DATE
    END AS purchase_date
  FROM lines
)
SELECT transaction_id, date_text, purchase_date,
       (year(purchase_date) * 10000 + month(purchase_date) * 100 + day(purchase_date))::INT AS date_key,
       strftime(purchase_date, '%m/%d/%y') AS label
FROM p
