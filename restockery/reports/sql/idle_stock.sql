WITH lake_end AS (SELECT coalesce(max(order_date), DATE '9999-12-31') AS as_of FROM ${dated_orders}),
counts_so_far AS (SELECT stock_raw.* FROM stock_raw, lake_end WHERE snapshot_date <= as_of::VARCHAR),
last_orders AS (
    SELECT sku_id, max(order_date) AS last_demand_date FROM ${dated_orders} WHERE quantity > 0 GROUP BY sku_id)
SELECT warehouse_id, sku_id, stock_date, free_stock, last_demand_date,
       (unit_price::DECIMAL(30, 2) * free_stock)::DECIMAL(18, 2) AS stock_value
FROM (WITH stock_raw AS (FROM counts_so_far) FROM ${stream_latest_stock})
LEFT JOIN last_orders USING (sku_id) LEFT JOIN products USING (sku_id)
WHERE free_stock > 0 AND coalesce(last_demand_date <= (FROM lake_end) - 14, true)
