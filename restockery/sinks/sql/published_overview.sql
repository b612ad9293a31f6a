SELECT business_date, sku_id, supplier_id, quantity, status, total_demand, final_order_quantity, exception_types
FROM (SELECT order_date AS business_date, sku_id, supplier_id, order_quantity AS quantity, 'GENERATED' AS status
      FROM ${replenishment_orders})
FULL JOIN (SELECT calculation_date AS business_date, * FROM ${demand_calculations}) USING (business_date, sku_id)
FULL JOIN (SELECT exception_date AS business_date, sku_id,
                  string_agg(exception_type, ',' ORDER BY exception_type) AS exception_types
           FROM ${daily_exceptions} GROUP BY ALL) USING (business_date, sku_id)
