SELECT date_trunc('hour', till_time) AS hour_start, category, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM ${typed_orders} LEFT JOIN products USING (sku_id)
WHERE business_day - till_time::DATE BETWEEN 0 AND 3
GROUP BY hour_start, category
