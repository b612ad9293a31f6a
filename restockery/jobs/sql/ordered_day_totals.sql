-- The figures in the report of a day that leads to orders.
SELECT order_date AS run_date,
       (SELECT count(*) FROM ${dated_orders} o WHERE o.order_date = line.order_date) AS lake_lines,
       (SELECT count(*) FROM ${dated_stock} WHERE stock_date = line.order_date) AS stock_rows,
       (SELECT count(*) FROM ${daily_demand} d WHERE d.order_date = line.order_date) AS audit_rows,
       count(*) AS order_lines, count(DISTINCT supplier_id) AS supplier_count,
       sum(order_quantity) AS total_units, sum(total_price) AS total_value
FROM ${replenishment_orders} line
GROUP BY order_date
