SELECT stock_date, s.sku_id, free_stock, coalesce(sum(demand), 0)::BIGINT AS week_demand,
       7 * greatest(free_stock, 0) / nullif(week_demand, 0) AS cover_days
FROM (SELECT stock_date, sku_id, sum(free_stock)::BIGINT AS free_stock FROM ${warehouse_stock} GROUP BY ALL) s
LEFT JOIN ${daily_demand} d ON d.sku_id = s.sku_id AND order_date BETWEEN stock_date - 6 AND stock_date
GROUP BY stock_date, s.sku_id, free_stock
