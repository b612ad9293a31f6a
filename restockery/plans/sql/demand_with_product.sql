SELECT order_date, sku_id, demand, product_name, supplier_id, unit_price, pack_size, min_order_quantity
FROM ${daily_demand} JOIN ${ordering_terms} USING (sku_id)
