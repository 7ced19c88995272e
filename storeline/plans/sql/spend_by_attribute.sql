-- Mean purchase and rows per product category, highest mean first.
WITH a AS (SELECT product_category, count(*) AS rows, avg(purchase) AS mean_purchase
           FROM shopper_purchases WHERE product_category IS NOT NULL GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY mean_purchase DESC NULLS LAST, product_category)::INT AS rank FROM a
