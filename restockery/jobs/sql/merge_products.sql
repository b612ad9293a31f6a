WITH winners AS (
    SELECT * EXCLUDE (feed_id)
    FROM products_feed
    WHERE length(sku_id) <= 50 AND coalesce(length(product_name), 0) <= 255 AND coalesce(length(category), 0) <= 100
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY sku_id)),
stored AS (SELECT * EXCLUDE (created_at) FROM products),
changed AS (FROM winners EXCEPT FROM stored)
SELECT *, if(sku_id IN (SELECT sku_id FROM stored), 'UPDATED', 'INSERTED') AS change_type FROM changed
UNION ALL
SELECT *, 'UNCHANGED' FROM stored ANTI JOIN changed USING (sku_id)
