SELECT snapshot_date, warehouse_id, count(*) AS row_count, count(DISTINCT sku_id) AS distinct_skus,
       coalesce(sum(available_stock), 0)::BIGINT AS total_available,
       coalesce(sum(reserved_stock), 0)::BIGINT AS total_reserved
FROM stock_raw
GROUP BY snapshot_date, warehouse_id
