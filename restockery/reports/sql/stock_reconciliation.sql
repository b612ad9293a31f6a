WITH counts AS (FROM ${warehouse_stock}),
full_counts AS (
    SELECT sku_id, stock_date, sum(available_stock)::BIGINT AS stock
    FROM counts JOIN (SELECT sku_id, count(DISTINCT warehouse_id) AS warehouses FROM counts GROUP BY ALL) USING (sku_id)
    GROUP BY sku_id, stock_date, warehouses
    HAVING count(*) = warehouses),
spans AS (
    SELECT sku_id, stock_date AS opening_date, lead(stock_date) OVER days AS closing_date,
           stock AS opening_stock, lead(stock) OVER days AS closing_stock
    FROM full_counts
    WINDOW days AS (PARTITION BY sku_id ORDER BY stock_date)),
movements AS (
    SELECT *,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM (SELECT DISTINCT * FROM goods_receipts) r
            WHERE r.sku_id = s.sku_id AND quantity > 0 AND try_cast(received_date AS DATE)::VARCHAR = received_date
              AND received_date > opening_date::VARCHAR AND received_date <= closing_date::VARCHAR) AS received,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM ${dated_orders} o
            WHERE o.sku_id = s.sku_id AND order_date >= opening_date AND order_date < closing_date) AS demand
    FROM spans s
    WHERE closing_date IS NOT NULL)
SELECT m.*, closing_stock - opening_stock - received + demand AS unexplained_units,
       (unit_price::DECIMAL(30, 2) * unexplained_units)::DECIMAL(18, 2) AS unexplained_value
FROM movements m LEFT JOIN products USING (sku_id)
