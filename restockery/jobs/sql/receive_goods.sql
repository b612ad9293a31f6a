SELECT l.*, coalesce(received, 0) AS received_quantity,
       greatest(ordered_quantity - received_quantity, 0) AS open_quantity, closed_date,
       CASE WHEN received IS NULL THEN 'OPEN' WHEN open_quantity > 0 THEN 'PARTIAL' ELSE 'RECEIVED' END AS status,
       open_quantity > 0 AND DATE '2025-12-02' - order_date > lead_time_days AS overdue
FROM ${ordered_lines} l
LEFT JOIN (SELECT supplier_id, order_date, sku_id, sum(quantity)::BIGINT AS received,
                  min(received_date) FILTER (so_far >= ordered_quantity) AS closed_date
           FROM ${posted_receipts} GROUP BY ALL) USING (supplier_id, order_date, sku_id)
