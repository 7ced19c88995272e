-- Rank of each (branch, city, customer type, gender, payment method) tuple, with its invoices.
WITH t AS (SELECT branch, city, customer_type, gender, payment_method, count(*) AS invoices
           FROM store_invoices GROUP BY ALL)
SELECT branch, city, customer_type, gender, payment_method,
       dense_rank() OVER (ORDER BY branch COLLATE "C", city COLLATE "C", customer_type COLLATE "C",
                                   gender COLLATE "C", payment_method COLLATE "C") AS customer_id,
       invoices
FROM t
