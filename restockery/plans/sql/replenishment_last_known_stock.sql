WITH latest AS (
    SELECT d.*, stock_date, available_stock AS available, reserved_stock AS reserved, safety_stock AS safety
    FROM ${demand_with_product} d
    LEFT JOIN (FROM ${stock_snapshot} WHERE available_stock IS NOT NULL AND reserved_stock IS NOT NULL) s
        ON s.sku_id = d.sku_id AND stock_date <= order_date
    QUALIFY row_number() OVER (
        PARTITION BY order_date, d.sku_id
        ORDER BY stock_date DESC, warehouse_id DESC NULLS LAST, available_stock DESC, reserved_stock DESC) = 1)
SELECT order_date, sku_id, supplier_id, demand, stock_date,
       coalesce(available, 50)::BIGINT AS available_stock,
       coalesce(reserved, 0)::BIGINT AS reserved_stock,
       coalesce(safety, 10)::BIGINT AS safety_stock,
       demand + safety_stock + reserved_stock - available_stock AS net_demand,
       greatest((net_demand + pack_size - 1) // pack_size * pack_size, min_order_quantity) AS order_quantity
FROM latest
WHERE net_demand > 0
