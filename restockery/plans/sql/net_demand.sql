SELECT order_date, sku_id, demand, safety_stock, free_stock, net_demand FROM ${reorder_decisions}
