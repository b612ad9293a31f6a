WITH needs AS (
    SELECT *,
           demand + safety_stock + reserved_stock - available_stock AS net_demand,
           md5(format('10:{}{}:{}{}:{}', order_date, length(supplier_id), supplier_id, length(sku_id), sku_id)) AS h
    FROM ${demand_with_stock} JOIN ${ordering_terms} USING (sku_id))
SELECT order_date, sku_id,
       format('{}-{}-3{}-8{}-{}', h[1:8], h[9:12], h[14:16], h[18:20], h[21:32]) AS order_id,
       supplier_id, supplier_name, product_name, demand, available_stock, reserved_stock, safety_stock, net_demand,
       greatest((net_demand + pack_size - 1) // pack_size * pack_size, min_order_quantity) AS order_quantity,
       pack_size, unit_price,
       (unit_price::DECIMAL(30, 2) * order_quantity)::DECIMAL(18, 2) AS total_price,
       lead_time_days
FROM needs
WHERE net_demand > 0
