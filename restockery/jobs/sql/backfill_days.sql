WITH days AS (SELECT DISTINCT order_date FROM ${dated_orders}),
audited AS (
    SELECT order_date, count(*) FILTER (sku_id <> '') AS audited_skus FROM ${aggregated_demand} GROUP BY order_date),
planned AS (
    SELECT order_date, count(*) AS planned_lines, count(DISTINCT supplier_id) AS planned_suppliers,
           sum(order_quantity) AS planned_units, bool_or(unit_price IS NULL) AS unpriced
    FROM ${replenishment_orders}
    GROUP BY order_date),
assessed AS (
    SELECT *,
           CASE WHEN audited_skus IS NULL THEN 'NO_DEMAND'
                WHEN NOT EXISTS ${products_with_suppliers} THEN 'NO_PRODUCTS'
                WHEN unpriced THEN 'MISSING_PRICE'
                WHEN planned_lines IS NULL THEN 'NO_ORDERS'
                ELSE 'ORDERED' END AS outcome
    FROM days LEFT JOIN audited USING (order_date) LEFT JOIN planned USING (order_date))
SELECT order_date, outcome,
       if(outcome IN ('NO_ORDERS', 'ORDERED'), audited_skus, 0) AS audit_rows,
       if(outcome = 'ORDERED', planned_lines, 0) AS order_lines,
       if(outcome = 'ORDERED', planned_suppliers, 0) AS supplier_count,
       if(outcome = 'ORDERED', planned_units, 0)::BIGINT AS total_units
FROM assessed
