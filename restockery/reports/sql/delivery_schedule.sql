WITH lines AS (SELECT *, order_date + greatest(lead_time_days, 0) AS due_date FROM ${replenishment_orders})
SELECT supplier_id, due_date, count(*) AS lines_due, sum(order_quantity)::BIGINT AS units_due,
       coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS value_due,
       (SELECT coalesce(sum(order_quantity), 0) FROM lines other
        WHERE other.supplier_id = due.supplier_id
          AND other.order_date <= due.due_date AND other.due_date > due.due_date)::BIGINT AS units_in_transit
FROM lines due
GROUP BY supplier_id, due_date
