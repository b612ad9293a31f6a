-- What the supplier_orders table holds for a day that is up to date.
SELECT supplier_id, order_date, sku_id, order_id, order_quantity AS quantity FROM ${replenishment_orders}
