SELECT stock_date, sku_id, warehouse_id, available_stock, reserved_stock,
       coalesce(safety_stock_level, 10) AS safety_stock
FROM ${dated_stock} LEFT JOIN safety_stock USING (sku_id, warehouse_id)
WHERE sku_id IS NOT NULL
