WITH pooled AS (
    SELECT stock_date AS order_date, sku_id, count(*) AS warehouses, sum(available_stock) AS available,
           sum(reserved_stock) AS reserved, sum(coalesce(safety_stock_level, 10)) AS safety
    FROM ${warehouse_stock} LEFT JOIN safety_stock USING (sku_id, warehouse_id)
    GROUP BY stock_date, sku_id)
SELECT order_date, sku_id, supplier_id, demand,
       coalesce(warehouses, 0)::INT AS warehouse_count,
       coalesce(available, 50)::BIGINT AS available_stock,
       coalesce(reserved, 0)::BIGINT AS reserved_stock,
       coalesce(safety, 10)::BIGINT AS safety_stock,
       demand + safety_stock + reserved_stock - available_stock AS net_demand,
       greatest((net_demand + pack_size - 1) // pack_size * pack_size, min_order_quantity) AS order_quantity,
       (unit_price::DECIMAL(30, 2) * order_quantity)::DECIMAL(18, 2) AS total_price
FROM ${demand_with_product} LEFT JOIN pooled USING (order_date, sku_id)
WHERE net_demand > 0
