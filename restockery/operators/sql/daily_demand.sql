-- The positive demand of each day and non-empty SKU.
SELECT order_date, sku_id, sum(quantity)::BIGINT AS demand, max(quantity) AS largest_line
FROM ${dated_orders}
WHERE sku_id <> ''
GROUP BY order_date, sku_id
HAVING sum(quantity) > 0
