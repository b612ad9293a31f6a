-- The figures that the daily sketches estimate.
SELECT CASE grouping(week, order_date) WHEN 0 THEN 'DAY' WHEN 1 THEN 'WEEK' ELSE 'ALL' END AS grain,
       coalesce(order_date, week) AS period_start, count(*) AS line_count,
       count(DISTINCT (order_date, store_id, order_id)) AS orders, count(DISTINCT sku_id) AS skus
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week FROM ${dated_orders})
WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY ROLLUP (week, order_date)
