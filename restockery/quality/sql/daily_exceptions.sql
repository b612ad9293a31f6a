WITH demanded AS (
    SELECT order_date, sku_id, demand, sku_id IN (SELECT sku_id FROM products) AS known,
           (SELECT count(*) FROM ${products_with_suppliers} s WHERE s.sku_id = d.sku_id) AS links
    FROM ${daily_demand} d),
found (exception_date, sku_id, exception_type, severity, message) AS (
    SELECT order_date, sku_id, 'BAD_QUANTITY', 'WARNING',
           count(*) || ' order lines have no readable quantity and were not counted'
    FROM ${dated_orders} WHERE sku_id <> '' AND quantity IS NULL GROUP BY order_date, sku_id
    UNION ALL
    SELECT order_date, sku_id, 'UNKNOWN_SKU', 'ERROR',
           demand || ' units were ordered of a SKU that is not in the product master'
    FROM demanded WHERE NOT known
    UNION ALL
    SELECT order_date, sku_id, 'NO_PRIMARY_SUPPLIER', 'ERROR',
           demand || ' units were ordered of a product that has no primary supplier'
    FROM demanded WHERE known AND links = 0
    UNION ALL
    SELECT order_date, sku_id, 'MULTIPLE_PRIMARY', 'WARNING',
           links || ' suppliers are marked primary; the greatest id was used'
    FROM demanded WHERE links > 1
    UNION ALL
    SELECT order_date, sku_id, 'STOCK_DEFAULTED', 'WARNING', 'No usable stock count; 50 units were assumed'
    FROM ${reorder_decisions} WHERE stock_defaulted
    UNION ALL
    SELECT order_date, sku_id, 'MISSING_PRICE', 'ERROR',
           order_quantity || ' units are to be bought, but the product has no price'
    FROM ${replenishment_orders} WHERE unit_price IS NULL),
hashed AS (
    SELECT *, md5(format('10:{}{}:{}{}:{}',
                         exception_date, length(sku_id), sku_id, length(exception_type), exception_type)) AS h
    FROM found)
SELECT exception_date, sku_id, exception_type, severity, supplier_id,
       format('{}-{}-3{}-8{}-{}', h[1:8], h[9:12], h[14:16], h[18:20], h[21:32]) AS exception_id, message
FROM hashed LEFT JOIN ${ordering_terms} USING (sku_id)
