-- The receipts posted by 2025-12-02, each with its line and that line's total at the end of the day.
SELECT l.*, r.day AS received_date, r.quantity,
       sum(r.quantity) OVER (PARTITION BY l.supplier_id, l.order_date, l.sku_id ORDER BY r.day) AS so_far
FROM ${ordered_lines} l
JOIN (SELECT DISTINCT *, try_cast(received_date AS DATE) AS day FROM goods_receipts) r
  ON r.supplier_id = l.supplier_id AND r.sku_id = l.sku_id AND r.order_date = l.order_date::VARCHAR
WHERE r.quantity > 0 AND r.day::VARCHAR = r.received_date AND r.day BETWEEN l.order_date AND DATE '2025-12-02'
