SELECT count(*) AS product_count, count(DISTINCT category) AS distinct_categories, avg(unit_price) AS mean_price
FROM products
