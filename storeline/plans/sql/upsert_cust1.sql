-- cust1 dimension after applying every run's export as a type-1 upsert.
SELECT unique_id, segment_id, age, gender, city_category, stay_in_current_city_years, marital_status,
       visit_prob, run_id, first_run_id
FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY run_time DESC, run_id DESC) AS rn,
             arg_min(run_id, (run_time, run_id)) OVER (PARTITION BY unique_id) AS first_run_id
      FROM run_cust1 WHERE unique_id IS NOT NULL)
WHERE rn = 1
