SELECT order_date,
       (row_number() OVER (PARTITION BY order_date ORDER BY sum(quantity) DESC NULLS LAST, sku_id))::INT AS sales_rank,
       sku_id, product_name, sum(quantity)::BIGINT AS total_vendu
FROM ${dated_orders} JOIN products USING (sku_id)
WHERE store_id IS NOT NULL
GROUP BY order_date, sku_id, product_name
QUALIFY sales_rank <= 10
