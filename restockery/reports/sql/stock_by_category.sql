SELECT stock_date, category,
       sum(available_stock)::BIGINT AS stock_disponible, sum(reserved_stock)::BIGINT AS stock_reserve,
       (row_number() OVER (PARTITION BY stock_date ORDER BY stock_disponible DESC NULLS LAST, category NULLS LAST))::INT
           AS category_rank
FROM ${dated_stock} JOIN products USING (sku_id)
GROUP BY stock_date, category
