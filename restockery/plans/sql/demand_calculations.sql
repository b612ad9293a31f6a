SELECT order_date AS calculation_date, d.sku_id, total_demand,
       coalesce(s.available_stock, 50)::BIGINT AS available_stock,
       greatest(0, total_demand + coalesce(s.safety_stock::BIGINT - s.available_stock, 10 - 50)) AS net_demand,
       final_order_quantity
FROM ${demand_with_order_quantity} d
LEFT JOIN ${last_row_per_sku} s ON s.sku_id = d.sku_id AND s.stock_date = d.order_date
