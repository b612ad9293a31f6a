SELECT supplier_id,
       (row_number() OVER (PARTITION BY supplier_id ORDER BY sku_id))::INT AS item_no,
       'supplier_' || replace(supplier_id, '/', '_') || '_2025-12-02.json' AS file_name,
       line.supplier_name, order_date, total_items, total_value, sku_id, product_name, order_quantity, total_price,
       calculation
FROM ${replenishment_orders} line
JOIN ${supplier_documents} USING (order_date, supplier_id)
JOIN ${reorder_decisions} USING (order_date, sku_id)
WHERE order_date = DATE '2025-12-02'
