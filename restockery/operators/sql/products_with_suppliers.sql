SELECT sku_id, supplier_id, product_name, unit_price,
       coalesce(pack_size, 1) AS pack_size,
       coalesce(min_order_quantity, 0) AS min_order_quantity,
       coalesce(lead_time_days, 7) AS lead_time_days,
       supplier_name
FROM product_supplier JOIN products USING (sku_id) JOIN suppliers USING (supplier_id)
WHERE is_primary
