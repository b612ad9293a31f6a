WITH all_products AS (FROM products UNION ALL BY NAME FROM products_feed),
all_suppliers AS (FROM suppliers UNION ALL BY NAME FROM suppliers_feed),
master AS (
    SELECT 'products' AS table_name, sku_id IS NOT NULL AS keyed, * FROM all_products
    UNION ALL BY NAME
    SELECT 'suppliers' AS table_name, supplier_id IS NOT NULL AS keyed, * FROM all_suppliers
    UNION ALL BY NAME
    SELECT 'product_supplier' AS table_name, sku_id || supplier_id IS NOT NULL AS keyed, *
    FROM (FROM product_supplier UNION ALL BY NAME FROM product_supplier_feed)
    UNION ALL BY NAME
    SELECT 'safety_stock' AS table_name, sku_id || warehouse_id IS NOT NULL AS keyed, * FROM safety_stock),
assessed AS (
    SELECT *, [
        if(NOT keyed AND table_name IN ('products', 'suppliers'), 'NULL_KEY', NULL),
        if(keyed AND count(*) OVER (PARTITION BY table_name, sku_id, supplier_id, warehouse_id) > 1,
           'DUPLICATE_KEY', NULL),
        if(sku_id IS NOT NULL AND NOT EXISTS (FROM all_products p WHERE p.sku_id = m.sku_id), 'ORPHAN_SKU', NULL),
        if(supplier_id IS NOT NULL AND NOT EXISTS (FROM all_suppliers s WHERE s.supplier_id = m.supplier_id),
           'ORPHAN_SUPPLIER', NULL),
        if(length(sku_id) > 50 OR length(supplier_id) > 20 OR length(warehouse_id) > 20
           OR length(product_name) > 255 OR length(supplier_name) > 255 OR length(category) > 100, 'TOO_LONG', NULL)
    ] AS rules
    FROM master m)
SELECT table_name, rule_name, sku_id, supplier_id, warehouse_id, count(*) AS row_count
FROM (SELECT *, unnest(rules) AS rule_name FROM assessed)
WHERE rule_name IS NOT NULL
GROUP BY ALL
