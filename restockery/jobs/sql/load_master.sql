WITH entities AS (
    SELECT 'products' AS table_name, feed_id, sku_id AS id, sku_id IN (SELECT sku_id FROM products) AS stored,
           length(sku_id) > 50 OR length(product_name) > 255 OR length(category) > 100 AS too_long
    FROM products_feed
    UNION ALL
    SELECT 'suppliers', feed_id, supplier_id, supplier_id IN (SELECT supplier_id FROM suppliers),
           length(supplier_id) > 20 OR length(supplier_name) > 255
    FROM suppliers_feed),
assessed AS (
    SELECT *,
           CASE WHEN id IS NULL THEN 'NULL_KEY'
                WHEN too_long THEN 'TOO_LONG'
                WHEN stored OR feed_id > min(feed_id) FILTER (too_long IS NOT TRUE) OVER (PARTITION BY table_name, id)
                    THEN 'DUPLICATE'
                ELSE 'LOADED' END AS verdict
    FROM entities),
links AS (
    SELECT *,
           CASE WHEN length(sku_id) > 50 OR length(supplier_id) > 20 THEN 'TOO_LONG'
                WHEN sku_id IS NOT NULL AND sku_id NOT IN (
                    SELECT sku_id FROM products
                    UNION SELECT id FROM assessed WHERE table_name = 'products' AND verdict = 'LOADED') THEN 'ORPHAN'
                WHEN supplier_id IS NOT NULL AND supplier_id NOT IN (
                    SELECT supplier_id FROM suppliers
                    UNION SELECT id FROM assessed WHERE table_name = 'suppliers' AND verdict = 'LOADED') THEN 'ORPHAN'
                WHEN EXISTS (FROM product_supplier s WHERE s.sku_id = f.sku_id AND s.supplier_id = f.supplier_id)
                  OR EXISTS (FROM product_supplier_feed e
                             WHERE e.sku_id = f.sku_id AND e.supplier_id = f.supplier_id AND e.feed_id < f.feed_id)
                    THEN 'DUPLICATE'
                ELSE 'LOADED' END AS link_verdict
    FROM product_supplier_feed f)
SELECT table_name, feed_id, verdict, NULL::BOOLEAN AS is_primary FROM assessed
UNION ALL
SELECT 'product_supplier', feed_id, link_verdict, if(link_verdict = 'LOADED', is_primary IS TRUE, NULL) FROM links
