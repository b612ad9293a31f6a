-- The observations whose quantiles are estimated.
SELECT category, list(demand ORDER BY demand) AS demands
FROM ${daily_demand} JOIN products USING (sku_id)
GROUP BY category
