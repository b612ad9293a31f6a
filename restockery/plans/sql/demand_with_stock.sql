SELECT order_date, sku_id, demand, warehouse_id,
       if(stock_defaulted, 50, available_stock)::BIGINT AS available_stock,
       if(stock_defaulted, 0, reserved_stock)::BIGINT AS reserved_stock,
       if(stock_defaulted, 10, safety_stock)::BIGINT AS safety_stock,
       stock_defaulted
FROM (SELECT d.*, s.* EXCLUDE (sku_id), available_stock IS NULL OR reserved_stock IS NULL AS stock_defaulted
      FROM ${demand_with_product} d
      LEFT JOIN ${last_row_per_sku} s ON s.sku_id = d.sku_id AND s.stock_date = d.order_date)
