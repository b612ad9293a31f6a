SELECT *, count(*) OVER (PARTITION BY stock_date, sku_id) AS candidate_rows
FROM ${stock_snapshot}
WHERE sku_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY stock_date, sku_id
    ORDER BY warehouse_id DESC NULLS LAST, available_stock DESC NULLS LAST, reserved_stock DESC NULLS LAST) = 1
