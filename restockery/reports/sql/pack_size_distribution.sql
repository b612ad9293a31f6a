SELECT pack_size, count(*) AS product_count, (row_number() OVER (ORDER BY count(*) DESC, pack_size))::INT AS size_rank
FROM products
WHERE pack_size IS NOT NULL
GROUP BY pack_size
