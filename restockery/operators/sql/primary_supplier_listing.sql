SELECT sku_id, supplier_id, product_name, supplier_name, lead_time_days
FROM product_supplier JOIN products USING (sku_id) JOIN suppliers USING (supplier_id)
WHERE is_primary
