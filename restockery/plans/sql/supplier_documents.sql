SELECT order_date, supplier_id, supplier_name, count(*) AS total_items,
       if(bool_or(total_price IS NULL), NULL, sum(total_price))::DECIMAL(18, 2) AS total_value,
       list(struct_pack(sku_id, order_quantity, unit_price, total_price) ORDER BY sku_id) AS items
FROM ${replenishment_orders}
GROUP BY order_date, supplier_id, supplier_name
