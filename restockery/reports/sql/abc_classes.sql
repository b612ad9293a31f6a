WITH sold AS (
    SELECT sku_id, (sum(quantity)::BIGINT * unit_price::DECIMAL(30, 2))::DECIMAL(18, 2) AS sales_value
    FROM orders_raw JOIN products USING (sku_id)
    GROUP BY sku_id, unit_price
    HAVING sales_value > 0),
ranked AS (
    SELECT *, row_number() OVER ranking AS value_rank, sum(sales_value) OVER ranking AS upto,
           sum(sales_value) OVER () AS overall
    FROM sold
    WINDOW ranking AS (ORDER BY sales_value DESC, sku_id))
SELECT sku_id, sales_value, value_rank, upto::DECIMAL(18, 2) AS running_value,
       CASE WHEN upto - sales_value < 0.80 * overall THEN 'A'
            WHEN upto - sales_value < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
