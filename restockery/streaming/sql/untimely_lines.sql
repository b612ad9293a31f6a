-- The lines that the hourly sales set aside.
SELECT * EXCLUDE (business_day, till_time)
FROM ${typed_orders}
WHERE (business_day - till_time::DATE BETWEEN 0 AND 3) IS NOT TRUE
