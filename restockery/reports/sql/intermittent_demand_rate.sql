-- The smoothing unrolled: a day weighs 0.1 (the first day 1), times 0.9 for each demand day after it.
WITH weighted AS (
    SELECT *,
           order_date - coalesce(lag(order_date) OVER days, (SELECT min(order_date) - 1 FROM ${dated_orders})) AS gap,
           if(row_number() OVER days = 1, 1, 0.1)
               * pow(0.9, count(*) OVER (PARTITION BY sku_id) - row_number() OVER days) AS weight
    FROM ${daily_demand}
    WINDOW days AS (PARTITION BY sku_id ORDER BY order_date))
SELECT sku_id, count(*) AS demand_days, max(order_date) AS last_date, sum(weight * demand) AS smoothed_size,
       sum(weight * gap) AS smoothed_gap, smoothed_size / smoothed_gap AS daily_rate
FROM weighted
GROUP BY sku_id
