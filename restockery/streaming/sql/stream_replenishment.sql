-- Once the stream has ended, the drafts equal the batch plan.
SELECT order_date, sku_id, supplier_id, demand, net_demand, order_quantity, total_price FROM ${replenishment_orders}
