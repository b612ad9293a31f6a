-- The greatest complete count of each day, warehouse and SKU.
SELECT *, available_stock::BIGINT - reserved_stock AS free_stock
FROM ${dated_stock}
WHERE sku_id <> '' AND warehouse_id IS NOT NULL AND available_stock IS NOT NULL AND reserved_stock IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stock_date, warehouse_id, sku_id ORDER BY available_stock DESC, reserved_stock DESC) = 1
