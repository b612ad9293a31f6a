SELECT order_date AS business_date, sku_id, demand, free_stock, demand - free_stock AS shortfall
FROM ${daily_demand}
JOIN (SELECT stock_date AS order_date, sku_id, sum(free_stock)::BIGINT AS free_stock
      FROM ${warehouse_stock}
      GROUP BY ALL) USING (order_date, sku_id)
WHERE demand > free_stock
