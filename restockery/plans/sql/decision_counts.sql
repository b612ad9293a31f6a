SELECT order_date, count(*) FILTER (needs_order) AS skus_to_order, count(*) FILTER (NOT needs_order) AS covered_skus
FROM ${reorder_decisions}
GROUP BY order_date
