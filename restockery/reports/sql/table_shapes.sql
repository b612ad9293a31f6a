SELECT table_name, row_count, count(*)::INT AS column_count, string_agg(name, ',' ORDER BY name) AS column_names
FROM (SELECT 'orders_raw', (SELECT count(*) FROM orders_raw), column_name FROM (DESCRIBE orders_raw)
      UNION ALL SELECT 'stock_raw', (SELECT count(*) FROM stock_raw), column_name FROM (DESCRIBE stock_raw)
      UNION ALL SELECT 'products', (SELECT count(*) FROM products), column_name FROM (DESCRIBE products)
      UNION ALL SELECT 'suppliers', (SELECT count(*) FROM suppliers), column_name FROM (DESCRIBE suppliers)
      UNION ALL SELECT 'product_supplier', (SELECT count(*) FROM product_supplier), column_name
                FROM (DESCRIBE product_supplier)
      UNION ALL SELECT 'safety_stock', (SELECT count(*) FROM safety_stock), column_name FROM (DESCRIBE safety_stock)
      UNION ALL SELECT 'orders_clean', (SELECT count(*) FROM ${orders_clean}), column_name
                FROM (DESCRIBE ${orders_clean})
      UNION ALL SELECT 'stock_clean', (SELECT count(*) FROM ${stock_clean}), column_name
                FROM (DESCRIBE ${stock_clean})) shapes (table_name, row_count, name)
GROUP BY table_name, row_count
