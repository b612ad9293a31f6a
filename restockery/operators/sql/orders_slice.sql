SELECT * FROM orders_raw WHERE order_date = '2025-12-02' AND store_id = 'ST0000'
