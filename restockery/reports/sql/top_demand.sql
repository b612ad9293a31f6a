SELECT order_date, (row_number() OVER (PARTITION BY order_date ORDER BY demand DESC, sku_id))::INT AS demand_rank,
       sku_id, demand AS total_demand
FROM ${daily_demand}
QUALIFY demand_rank <= 200
