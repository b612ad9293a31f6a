SELECT sku_id, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       (SELECT any_value(p.sku_id) FROM products p
        WHERE upper(trim(p.sku_id, ' ')) = upper(trim(o.sku_id, ' '))
        HAVING count(*) = 1) AS likely_sku
FROM orders_raw o
WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products)
GROUP BY sku_id
