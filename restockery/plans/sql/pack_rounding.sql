SELECT order_date, sku_id, net_demand, pack_size,
       (net_demand + pack_size - 1) // pack_size AS packs, packs * pack_size AS packed_quantity
FROM ${replenishment_orders}
