-- The purchase lines as of 2025-12-02.
SELECT supplier_id, try_cast(order_date AS DATE) AS order_date, sku_id, sum(quantity)::BIGINT AS ordered_quantity,
       greatest(coalesce(max(lead_time_days), 7), 0) AS lead_time_days
FROM purchase_lines p
WHERE supplier_id <> '' AND sku_id <> '' AND quantity > 0
  AND try_cast(p.order_date AS DATE)::VARCHAR = p.order_date AND p.order_date <= '2025-12-02'
GROUP BY ALL
