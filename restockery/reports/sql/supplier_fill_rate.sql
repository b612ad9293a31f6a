SELECT supplier_id, supplier_name, lines.* EXCLUDE (supplier_id), lead_times.* EXCLUDE (supplier_id)
FROM (SELECT supplier_id, count(*) AS order_lines, sum(ordered_quantity)::BIGINT AS ordered_units,
             sum(received_quantity)::BIGINT AS received_units, count(*) FILTER (due) AS due_lines,
             sum(least(received_quantity, ordered_quantity)) FILTER (due) / sum(ordered_quantity) FILTER (due)
                 AS fill_rate,
             avg((closed_date - order_date <= lead_time_days IS TRUE)::INT) FILTER (due) AS on_time_rate
      FROM (SELECT *, DATE '2025-12-02' - order_date > lead_time_days AS due FROM ${receive_goods})
      GROUP BY supplier_id) lines
LEFT JOIN (SELECT supplier_id, weighted_avg(received_date - order_date, quantity) AS mean_lead_days,
                  weighted_avg(lead_time_days::BIGINT, quantity) AS mean_quoted_days,
                  max(received_date - order_date)::INT AS max_lead_days
           FROM ${posted_receipts} GROUP BY supplier_id) lead_times USING (supplier_id)
LEFT JOIN suppliers USING (supplier_id)
