SELECT warehouse_id, sku_id, stock_date, available_stock, reserved_stock, free_stock
FROM ${warehouse_stock}
QUALIFY stock_date = max(stock_date) OVER (PARTITION BY warehouse_id, sku_id)
