-- The order lines of a real business day.
SELECT * REPLACE (try_cast(order_date AS DATE) AS order_date)
FROM orders_raw
WHERE regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') AND try_cast(order_date AS DATE) >= DATE '0001-01-01'
