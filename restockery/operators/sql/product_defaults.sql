SELECT sku_id, supplier_id,
       coalesce(p.pack_size, 1) AS pack_size,
       coalesce(p.min_order_quantity, 0) AS min_order_quantity,
       coalesce(l.lead_time_days, 7) AS lead_time_days,
       p.pack_size IS NULL AS pack_size_defaulted,
       p.min_order_quantity IS NULL AS min_order_quantity_defaulted,
       l.lead_time_days IS NULL AS lead_time_days_defaulted
FROM product_supplier l JOIN products p USING (sku_id) JOIN suppliers USING (supplier_id)
WHERE is_primary
