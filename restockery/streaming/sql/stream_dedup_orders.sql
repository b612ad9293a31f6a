SELECT order_date, store_id, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM ${dated_orders})
WHERE store_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY order_date, store_id
