SELECT order_date,
       count(*) FILTER (needs_order) AS order_lines,
       count(*) FILTER (NOT needs_order) AS covered_skus,
       count(*) FILTER (stock_defaulted) AS defaulted_skus,
       count(DISTINCT supplier_id) AS supplier_count,
       if(bool_or(needs_order AND total_price IS NULL), NULL, coalesce(sum(total_price), 0))::DECIMAL(18, 2)
           AS total_value,
       total_value::DOUBLE / nullif(order_lines, 0) AS mean_value,
       avg(order_quantity) AS mean_quantity
FROM ${reorder_decisions} LEFT JOIN ${replenishment_orders} USING (order_date, sku_id)
GROUP BY order_date
