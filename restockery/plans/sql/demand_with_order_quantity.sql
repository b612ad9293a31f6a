SELECT order_date, sku_id, d.demand AS total_demand, coalesce(order_quantity, 0) AS final_order_quantity
FROM ${daily_demand} d LEFT JOIN ${replenishment_orders} USING (order_date, sku_id)
