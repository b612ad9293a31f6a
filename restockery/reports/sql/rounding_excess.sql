SELECT sku_id, count(*) AS order_lines, sum(net_demand)::BIGINT AS net_units,
       sum(packed - net_demand)::BIGINT AS pack_excess,
       sum(order_quantity - packed)::BIGINT AS minimum_excess,
       count(*) FILTER (order_quantity > packed) AS minimum_lines,
       count(*) FILTER (order_quantity % pack_size > 0) AS broken_pack_lines,
       ((pack_excess + minimum_excess) * unit_price::DECIMAL(30, 2))::DECIMAL(18, 2) AS excess_value
FROM (SELECT *, (net_demand + pack_size - 1) // pack_size * pack_size AS packed FROM ${replenishment_orders})
GROUP BY sku_id, unit_price
