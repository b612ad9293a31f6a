SELECT order_id, store_id, sku_id, quantity, till_time AS order_timestamp, business_day AS order_date
FROM ${typed_orders} line
WHERE line.order_date IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL
