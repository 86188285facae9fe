-- duplicate_counts: surplus rows per Bronze key, gate form and monitor form.
SELECT 'customers' AS table_name, 'customer_id' AS key_column, count(*) - count(DISTINCT customer_id) AS gate_surplus, count(customer_id) - count(DISTINCT customer_id) AS monitor_surplus FROM bronze_customers
UNION ALL SELECT 'orders' AS table_name, 'order_id' AS key_column, count(*) - count(DISTINCT order_id) AS gate_surplus, count(order_id) - count(DISTINCT order_id) AS monitor_surplus FROM bronze_orders
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS key_column, count(*) - count(DISTINCT order_item_id) AS gate_surplus, count(order_item_id) - count(DISTINCT order_item_id) AS monitor_surplus FROM bronze_order_items
UNION ALL SELECT 'products' AS table_name, 'product_id' AS key_column, count(*) - count(DISTINCT product_id) AS gate_surplus, count(product_id) - count(DISTINCT product_id) AS monitor_surplus FROM bronze_products
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS key_column, count(*) - count(DISTINCT payment_id) AS gate_surplus, count(payment_id) - count(DISTINCT payment_id) AS monitor_surplus FROM bronze_payments
UNION ALL SELECT 'shipments' AS table_name, 'shipment_id' AS key_column, count(*) - count(DISTINCT shipment_id) AS gate_surplus, count(shipment_id) - count(DISTINCT shipment_id) AS monitor_surplus FROM bronze_shipments
