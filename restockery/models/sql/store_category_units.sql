-- The units that make up each store's category mix.
SELECT store_id, category, sum(quantity)::BIGINT AS units
FROM orders_raw JOIN products USING (sku_id)
WHERE store_id IS NOT NULL AND quantity > 0 AND category IS NOT NULL
GROUP BY store_id, category
