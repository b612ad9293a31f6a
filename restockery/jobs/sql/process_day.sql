SELECT a.*, supplier_id, order_quantity AS quantity, if(order_quantity > 0, 'GENERATED', NULL) AS status
FROM ${demand_calculations} a
LEFT JOIN ${replenishment_orders} o ON o.order_date = a.calculation_date AND o.sku_id = a.sku_id
WHERE calculation_date = DATE '2025-12-02'
  AND calculation_date IN (SELECT order_date FROM ${backfill_days} WHERE outcome IN ('NO_ORDERS', 'ORDERED'))
