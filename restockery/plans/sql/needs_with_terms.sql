-- What planning net of open orders starts from, in the order it takes them.
SELECT order_date, sku_id, line.supplier_id, net_demand, line.pack_size, min_order_quantity, line.lead_time_days
FROM ${replenishment_orders} line JOIN ${ordering_terms} USING (sku_id)
ORDER BY order_date
