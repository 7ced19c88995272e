-- Date, year, month and day of month of each invoice.
WITH inv AS (SELECT DISTINCT invoice_id, dtme FROM store_invoices),
p AS (SELECT invoice_id,
        CASE WHEN regexp_full_match(split_part(dtme, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(split_part(dtme, ' ', 1), '%Y-%m-%d')::DATE END AS invoice_date
      FROM inv)
SELECT invoice_id, invoice_date, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
       day(invoice_date)::INT AS day FROM p
