SELECT order_date, sku_id, demand,
       available_stock - reserved_stock AS free_stock,
       safety_stock, stock_defaulted,
       greatest(0, demand + safety_stock - free_stock) AS net_demand,
       net_demand > 0 AS needs_order,
       format('max(0, {} + {} - {}) = {}', demand, safety_stock, free_stock, net_demand) AS calculation
FROM ${demand_with_stock}
