WITH present AS (SELECT DISTINCT store_id, order_date FROM ${dated_orders} WHERE store_id IS NOT NULL),
expected AS (
    SELECT store_id, unnest(generate_series(
        (SELECT min(order_date) FROM present), (SELECT max(order_date) FROM present), INTERVAL 1 DAY
    ))::DATE AS order_date
    FROM (SELECT DISTINCT store_id FROM present)),
absent AS (
    SELECT *, order_date - (row_number() OVER (PARTITION BY store_id ORDER BY order_date))::INT AS run
    FROM (FROM expected EXCEPT FROM present))
SELECT store_id, min(order_date) AS first_date, max(order_date) AS last_date,
       count(*)::INT AS missing_days, count(file_path)::INT AS files_waiting
FROM absent LEFT JOIN order_files ON file_path = format('date={}/store_id={}/orders.json', order_date, store_id)
GROUP BY store_id, run
