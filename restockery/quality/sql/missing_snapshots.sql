WITH present AS (SELECT DISTINCT warehouse_id, stock_date FROM ${dated_stock} WHERE warehouse_id IS NOT NULL),
expected AS (
    SELECT warehouse_id, unnest(generate_series(
        (SELECT min(stock_date) FROM present), (SELECT max(stock_date) FROM present), INTERVAL 1 DAY
    ))::DATE AS stock_date
    FROM (SELECT DISTINCT warehouse_id FROM present)),
absent AS (
    SELECT *, stock_date - (row_number() OVER (PARTITION BY warehouse_id ORDER BY stock_date))::INT AS run
    FROM (FROM expected EXCEPT FROM present))
SELECT warehouse_id, min(stock_date) AS first_date, max(stock_date) AS last_date, count(*)::INT AS missing_days
FROM absent
GROUP BY warehouse_id, run
