-- The counts among which the fast movers are sought.
SELECT date_trunc('week', order_date)::DATE AS week_start, sku_id, count(*) AS line_count
FROM ${dated_orders}
WHERE sku_id <> ''
GROUP BY week_start, sku_id
