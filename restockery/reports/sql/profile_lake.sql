SELECT table_name, unnest(['row_count', 'column_count']) AS metric,
       unnest([row_count, column_count])::DOUBLE AS metric_value
FROM ${table_shapes}
WHERE table_name NOT LIKE '%_clean'
UNION ALL SELECT 'orders_raw', 'distinct_skus', count(DISTINCT sku_id) FROM orders_raw
UNION ALL SELECT 'orders_raw', 'total_quantity', coalesce(sum(quantity), 0) FROM orders_raw
UNION ALL SELECT 'stock_raw', 'distinct_skus', count(DISTINCT sku_id) FROM stock_raw
UNION ALL SELECT 'stock_raw', 'total_available', coalesce(sum(available_stock), 0) FROM stock_raw
UNION ALL SELECT 'stock_raw', 'total_reserved', coalesce(sum(reserved_stock), 0) FROM stock_raw
UNION ALL SELECT 'products', 'distinct_categories', count(DISTINCT category) FROM products
UNION ALL SELECT 'products', 'mean_price', avg(unit_price) FROM products
UNION ALL SELECT 'order_files', 'file_count', count(*) FROM order_files
UNION ALL SELECT 'order_files', 'total_bytes', coalesce(sum(strlen(content)), 0) FROM order_files
