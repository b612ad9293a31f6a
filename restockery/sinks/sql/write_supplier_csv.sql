WITH lines AS (SELECT * FROM ${replenishment_orders} WHERE order_date = DATE '2025-12-02'),
records AS (
    SELECT DISTINCT supplier_id, 1 AS number,
           ['SKU', 'PRODUIT', 'DEMANDE', 'STOCK_DISPONIBLE', 'STOCK_SECURITE', 'BESOIN_NET', 'QUANTITE_COMMANDEE',
            'TAILLE_PACK', 'PRIX_UNITAIRE', 'TOTAL'] AS fields
    FROM lines
    UNION ALL
    SELECT supplier_id, 1 + row_number() OVER (PARTITION BY supplier_id ORDER BY sku_id),
           [sku_id, coalesce(product_name, ''), demand::TEXT, available_stock::TEXT, safety_stock::TEXT,
            net_demand::TEXT, order_quantity::TEXT, pack_size::TEXT, coalesce(unit_price::TEXT, ''),
            coalesce(total_price::TEXT, '')]
    FROM lines)
SELECT supplier_id, number::INT AS record_no,
       'supplier_' || replace(supplier_id, '/', '_') || '_2025-12-02.csv' AS file_name,
       array_to_string(
           [if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', f) FOR f IN fields], ','
       ) AS record_text
FROM records
