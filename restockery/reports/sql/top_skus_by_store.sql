SELECT order_date, store_id,
       (row_number() OVER (PARTITION BY order_date, store_id ORDER BY sum(coalesce(quantity, 0)) DESC, sku_id))::INT
           AS sales_rank,
       sku_id, sum(coalesce(quantity, 0))::BIGINT AS total_quantity
FROM ${dated_orders}
WHERE store_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY order_date, store_id, sku_id
QUALIFY sales_rank <= 10
