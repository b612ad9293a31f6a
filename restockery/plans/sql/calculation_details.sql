SELECT order_date, sku_id, 'max(0, demand + safety_stock - available_stock)' AS formula,
       demand, safety_stock, free_stock AS available_stock, calculation
FROM ${reorder_decisions}
WHERE needs_order
