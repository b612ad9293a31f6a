SELECT *, TIMESTAMP '2025-12-03 01:00:00' AS calculated_at FROM ${replenishment_orders}
