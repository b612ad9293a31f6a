WITH members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY order_date, store_id, order_id) AS basket, sku_id
    FROM ${dated_orders}
    WHERE store_id IS NOT NULL AND order_id IS NOT NULL AND sku_id <> '' AND quantity > 0),
shares AS (SELECT sku_id, count(*) / (SELECT max(basket) FROM members) AS share FROM members GROUP BY sku_id),
pairs AS (
    SELECT basket, a.sku_id AS sku_a, b.sku_id AS sku_b
    FROM members a JOIN members b USING (basket)
    WHERE a.sku_id < b.sku_id
    QUALIFY count(*) OVER (PARTITION BY sku_a, sku_b) >= 25),
counted AS (
    SELECT sku_a, sku_b, NULL AS sku_c, count(*) AS basket_count FROM pairs GROUP BY sku_a, sku_b
    UNION ALL
    SELECT sku_a, sku_b, sku_id, count(*) FROM pairs JOIN members USING (basket) WHERE sku_id > sku_b GROUP BY ALL)
SELECT counted.*,
       basket_count / (SELECT max(basket) FROM members) / (a.share * b.share * coalesce(c.share, 1)) AS lift
FROM counted JOIN shares a ON a.sku_id = sku_a JOIN shares b ON b.sku_id = sku_b LEFT JOIN shares c ON c.sku_id = sku_c
WHERE basket_count >= 25
