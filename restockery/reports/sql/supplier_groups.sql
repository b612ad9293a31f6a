WITH RECURSIVE links AS (SELECT sku_id, supplier_id FROM product_supplier JOIN suppliers USING (supplier_id)),
rivals AS (SELECT DISTINCT a.supplier_id, b.supplier_id AS rival FROM links a JOIN links b USING (sku_id)),
reach (origin, supplier_id) AS (
    SELECT supplier_id, supplier_id FROM suppliers
    UNION
    SELECT origin, rival FROM reach JOIN rivals USING (supplier_id)),
members AS (SELECT supplier_id, min(origin) AS group_id FROM reach GROUP BY supplier_id)
SELECT supplier_id, group_id, group_suppliers, group_skus
FROM members
JOIN (SELECT group_id, count(DISTINCT supplier_id) AS group_suppliers, count(DISTINCT sku_id) AS group_skus
      FROM members LEFT JOIN links USING (supplier_id)
      GROUP BY group_id) USING (group_id)
