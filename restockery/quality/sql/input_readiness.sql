SELECT business_date, coalesce(o.n, 0) AS order_lines, coalesce(s.n, 0) AS stock_rows,
       (SELECT count(*) FROM products) AS product_count,
       (SELECT count(*) FROM suppliers) AS supplier_count,
       (SELECT count(*) FROM product_supplier WHERE is_primary) AS primary_links
FROM (SELECT order_date AS business_date, count(*) AS n FROM ${dated_orders} GROUP BY ALL) o
FULL JOIN (SELECT stock_date AS business_date, count(*) AS n FROM ${dated_stock} GROUP BY ALL) s USING (business_date)
