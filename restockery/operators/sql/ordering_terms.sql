-- The one supplier that each product is ordered from, with its terms.
SELECT * REPLACE (greatest(pack_size, 1) AS pack_size)
FROM ${products_with_suppliers}
WHERE sku_id <> ''
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY supplier_id DESC) = 1
