WITH calendar AS (
    SELECT sku_id, greatest(lead_time_days, 0) AS lead_time_days,
           unnest((SELECT coalesce(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY), [NULL])
                   FROM ${dated_orders}))::DATE AS order_date
    FROM ${ordering_terms})
SELECT sku_id, lead_time_days,
       avg(coalesce(demand, 0)) AS mean_demand,
       stddev_pop(coalesce(demand, 0)) AS demand_stddev,
       1.65 * demand_stddev * sqrt(lead_time_days) AS suggested_level,
       (SELECT sum(safety_stock_level) FROM safety_stock s WHERE s.sku_id = calendar.sku_id)::BIGINT AS current_level
FROM calendar LEFT JOIN ${daily_demand} USING (sku_id, order_date)
GROUP BY sku_id, lead_time_days
