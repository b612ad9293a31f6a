-- Each product's demand in the week that forecasts are tested on, and on the same weekday before.
WITH demands AS ${daily_demand}
SELECT p.sku_id, forecast_date, coalesce(now.demand, 0) AS actual_demand, coalesce(ago.demand, 0) AS naive_demand
FROM (SELECT sku_id, DATE '2025-11-26' + unnest(range(7))::INT AS forecast_date FROM products) p
LEFT JOIN demands now ON now.sku_id = p.sku_id AND now.order_date = forecast_date
LEFT JOIN demands ago ON ago.sku_id = p.sku_id AND ago.order_date = forecast_date - 7
