SELECT CASE grouping(supplier_id, week_start) WHEN 0 THEN 'WEEK' WHEN 1 THEN 'SUPPLIER' ELSE 'ALL' END AS grain,
       supplier_id, week_start, count(*) AS order_lines, count(DISTINCT sku_id) AS distinct_skus,
       sum(order_quantity)::BIGINT AS total_units, coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS total_value,
       count(*) - count(unit_price) AS unpriced_lines
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM ${replenishment_orders})
GROUP BY ROLLUP (supplier_id, week_start)
HAVING count(*) > 0
