-- The counts that the risk model is scored on, with what happened the next day.
SELECT today.stock_date, warehouse_id, sku_id, today.free_stock, tomorrow.free_stock <= 0 AS ran_out
FROM ${warehouse_stock} today JOIN ${warehouse_stock} tomorrow USING (warehouse_id, sku_id)
WHERE tomorrow.stock_date = today.stock_date + 1 AND today.free_stock > 0 AND today.stock_date >= '2025-11-25'
