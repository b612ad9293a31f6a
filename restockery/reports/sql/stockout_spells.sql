WITH counts AS (
    SELECT *, count(*) FILTER (free_stock > 0) OVER shelf AS spell, lead(stock_date) OVER shelf AS next_date
    FROM ${warehouse_stock}
    WINDOW shelf AS (PARTITION BY warehouse_id, sku_id ORDER BY stock_date))
SELECT warehouse_id, sku_id, min(stock_date) AS first_date, max(stock_date) AS last_date, count(*) AS snapshots,
       min(free_stock) AS lowest_free, last(next_date ORDER BY stock_date) AS recovered_date
FROM counts
WHERE free_stock <= 0
GROUP BY warehouse_id, sku_id, spell
