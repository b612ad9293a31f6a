WITH lines AS (
    SELECT *, (SELECT min(coalesce(other.lead_time_days, 7))
               FROM product_supplier other JOIN suppliers USING (supplier_id)
               WHERE other.sku_id = line.sku_id AND other.supplier_id <> line.supplier_id) AS fastest
    FROM ${replenishment_orders} line)
SELECT supplier_id, count(DISTINCT sku_id) AS ordered_skus, sum(order_quantity)::BIGINT AS total_units,
       count(DISTINCT sku_id) FILTER (fastest IS NULL) AS sole_source_skus,
       coalesce(sum(order_quantity) FILTER (fastest IS NULL), 0)::BIGINT AS sole_source_units,
       coalesce(sum(total_price) FILTER (fastest IS NULL), 0)::DECIMAL(18, 2) AS sole_source_value,
       coalesce(sum(order_quantity) FILTER (fastest > lead_time_days), 0)::BIGINT AS slower_units
FROM lines
GROUP BY supplier_id
