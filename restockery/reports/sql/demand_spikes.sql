WITH demands AS ${daily_demand},
lookback AS (
    SELECT *, order_date - unnest(range(1, 15))::INT AS earlier_day
    FROM demands
    WHERE demand >= 20 AND order_date >= (SELECT min(order_date) + 14 FROM ${dated_orders}))
SELECT l.order_date, l.sku_id, l.demand, median(coalesce(e.demand, 0)) AS usual_demand, l.largest_line
FROM lookback l LEFT JOIN demands e ON e.sku_id = l.sku_id AND e.order_date = l.earlier_day
GROUP BY l.order_date, l.sku_id, l.demand, l.largest_line
HAVING l.demand > 4 * usual_demand
