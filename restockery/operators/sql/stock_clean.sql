SELECT warehouse_id, sku_id, available_stock, reserved_stock,
       CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') AND snapshot_date >= '0001'
            THEN try_cast(snapshot_date AS DATE) END AS stock_date
FROM stock_raw
WHERE snapshot_date IS NOT NULL AND sku_id IS NOT NULL
