SELECT order_date, sku_id, sum(quantity)::BIGINT AS total_demand, count(*) AS order_count
FROM ${dated_orders}
WHERE sku_id IS NOT NULL
GROUP BY order_date, sku_id
HAVING sum(quantity) > 0
