-- Rule violations in the run files: required columns and string length limits.
SELECT 'run_cust1' AS table_name, 'unique_id' AS column_name, 'required' AS rule, count(*) FILTER (WHERE unique_id IS NULL) AS violations FROM run_cust1
UNION ALL SELECT 'run_cust2', 'unique_id', 'required', count(*) FILTER (WHERE unique_id IS NULL) FROM run_cust2
UNION ALL SELECT 'run_products', 'category', 'required', count(*) FILTER (WHERE category IS NULL) FROM run_products
UNION ALL SELECT 'run_products', 'unit_price', 'required', count(*) FILTER (WHERE unit_price IS NULL) FROM run_products
UNION ALL SELECT 'run_cust1', 'gender', 'max_length', count(*) FILTER (WHERE length(gender) > 10) FROM run_cust1
UNION ALL SELECT 'run_cust1', 'city_category', 'max_length', count(*) FILTER (WHERE length(city_category) > 20) FROM run_cust1
UNION ALL SELECT 'run_cust1', 'stay_in_current_city_years', 'max_length', count(*) FILTER (WHERE length(stay_in_current_city_years) > 10) FROM run_cust1
UNION ALL SELECT 'run_cust1', 'marital_status', 'max_length', count(*) FILTER (WHERE length(marital_status) > 10) FROM run_cust1
UNION ALL SELECT 'run_cust1', 'run_id', 'max_length', count(*) FILTER (WHERE length(run_id) > 20) FROM run_cust1
UNION ALL SELECT 'run_cust2', 'branch', 'max_length', count(*) FILTER (WHERE length(branch) > 50) FROM run_cust2
UNION ALL SELECT 'run_cust2', 'city', 'max_length', count(*) FILTER (WHERE length(city) > 50) FROM run_cust2
UNION ALL SELECT 'run_cust2', 'customer_type', 'max_length', count(*) FILTER (WHERE length(customer_type) > 20) FROM run_cust2
UNION ALL SELECT 'run_cust2', 'gender', 'max_length', count(*) FILTER (WHERE length(gender) > 10) FROM run_cust2
UNION ALL SELECT 'run_cust2', 'payment_method', 'max_length', count(*) FILTER (WHERE length(payment_method) > 20) FROM run_cust2
UNION ALL SELECT 'run_cust2', 'run_id', 'max_length', count(*) FILTER (WHERE length(run_id) > 20) FROM run_cust2
UNION ALL SELECT 'run_products', 'category', 'max_length', count(*) FILTER (WHERE length(category) > 100) FROM run_products
UNION ALL SELECT 'run_products', 'run_id', 'max_length', count(*) FILTER (WHERE length(run_id) > 20) FROM run_products
