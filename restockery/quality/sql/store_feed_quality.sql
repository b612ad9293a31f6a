SELECT store_id, count(*) AS line_count,
       count(*) - count(DISTINCT (order_id, sku_id, quantity, order_timestamp, order_date)) AS repeated_lines,
       count(*) FILTER (sku_id IS NULL OR sku_id NOT IN (SELECT sku_id FROM products)) AS unknown_sku_lines,
       count(*) FILTER (quantity IS NULL) AS null_quantity_lines,
       count(*) FILTER (business_day IS NULL) AS bad_date_lines,
       count(*) FILTER (till_time IS NULL) AS bad_timestamp_lines,
       count(*) FILTER (till_time::DATE < business_day) AS late_lines,
       greatest(0, max(business_day - till_time::DATE))::INT AS max_days_late
FROM ${typed_orders}
GROUP BY store_id
