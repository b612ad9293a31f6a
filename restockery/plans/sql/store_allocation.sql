WITH requests AS (
    SELECT order_date, sku_id, store_id, sum(quantity) AS requested,
           sum(sum(quantity)) OVER (PARTITION BY order_date, sku_id) AS wanted
    FROM ${dated_orders}
    WHERE store_id IS NOT NULL
    GROUP BY order_date, sku_id, store_id
    HAVING sum(quantity) > 0),
supplies AS (
    SELECT stock_date AS order_date, sku_id, sum(greatest(free_stock, 0)) AS supply
    FROM ${warehouse_stock}
    GROUP BY stock_date, sku_id),
shares AS (
    SELECT *, supply * requested // wanted AS whole, supply * requested % wanted AS remainder
    FROM requests JOIN supplies USING (order_date, sku_id)
    WHERE wanted > supply)
SELECT order_date, sku_id, store_id, requested::BIGINT AS requested, supply::BIGINT AS supply,
       (whole + (row_number() OVER (sku_day ORDER BY remainder DESC, store_id)
                 <= shares.supply - sum(whole) OVER sku_day)::INT)::BIGINT AS allocated
FROM shares
WINDOW sku_day AS (PARTITION BY order_date, sku_id)
