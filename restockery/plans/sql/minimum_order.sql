SELECT order_date, sku_id, packed_quantity, min_order_quantity,
       greatest(packed_quantity, min_order_quantity) AS order_quantity,
       min_order_quantity > packed_quantity AS raised_to_minimum
FROM ${pack_rounding} JOIN ${ordering_terms} USING (sku_id)
