SELECT ['WCS', 'WC', 'WS', 'W', 'CS', 'C', 'S', 'ALL'][grouping(week_start, category, store_id) + 1] AS grain,
       week_start, category, store_id, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price::DECIMAL(28, 2)), 0)::DECIMAL(18, 2) AS sales_value
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM ${dated_orders}) JOIN products USING (sku_id)
WHERE store_id IS NOT NULL
GROUP BY CUBE (week_start, category, store_id)
HAVING count(*) > 0
