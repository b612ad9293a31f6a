WITH stretches AS (
    SELECT stock_date, sku_id, warehouse_id, free_stock - coalesce(safety_stock_level, 10) AS balance,
           sum(abs(balance)) OVER (
               PARTITION BY stock_date, sku_id, sign(balance) ORDER BY abs(balance) DESC, warehouse_id) AS upto
    FROM ${warehouse_stock} LEFT JOIN safety_stock USING (sku_id, warehouse_id))
SELECT stock_date, sku_id, g.warehouse_id AS from_warehouse, t.warehouse_id AS to_warehouse,
       (least(g.upto, t.upto) - greatest(g.upto - g.balance, t.upto + t.balance))::BIGINT AS quantity
FROM stretches g JOIN stretches t USING (stock_date, sku_id)
WHERE g.balance > 0 AND t.balance < 0 AND quantity > 0
