-- bronze_expectations: fourteen named zero-valued expectations.
SELECT expectation_name, table_name, value, value = 0 AS passed FROM (
SELECT 'NO_NULL_CUSTOMER_IDS' AS expectation_name, 'customers' AS table_name, count(*) FILTER (WHERE customer_id IS NULL) AS value FROM bronze_customers
UNION ALL SELECT 'NO_NULL_ORDER_IDS' AS expectation_name, 'orders' AS table_name, count(*) FILTER (WHERE order_id IS NULL) AS value FROM bronze_orders
UNION ALL SELECT 'NO_NULL_ORDER_ITEM_IDS' AS expectation_name, 'order_items' AS table_name, count(*) FILTER (WHERE order_item_id IS NULL) AS value FROM bronze_order_items
UNION ALL SELECT 'NO_NULL_PRODUCT_IDS' AS expectation_name, 'products' AS table_name, count(*) FILTER (WHERE product_id IS NULL) AS value FROM bronze_products
UNION ALL SELECT 'NO_NULL_PAYMENT_IDS' AS expectation_name, 'payments' AS table_name, count(*) FILTER (WHERE payment_id IS NULL) AS value FROM bronze_payments
UNION ALL SELECT 'NO_NULL_SHIPMENT_IDS' AS expectation_name, 'shipments' AS table_name, count(*) FILTER (WHERE shipment_id IS NULL) AS value FROM bronze_shipments
UNION ALL SELECT 'NO_DUPLICATE_CUSTOMER_IDS' AS expectation_name, 'customers' AS table_name, count(customer_id) - count(DISTINCT customer_id) AS value FROM bronze_customers
UNION ALL SELECT 'NO_DUPLICATE_ORDER_IDS' AS expectation_name, 'orders' AS table_name, count(order_id) - count(DISTINCT order_id) AS value FROM bronze_orders
UNION ALL SELECT 'NO_DUPLICATE_ORDER_ITEM_IDS' AS expectation_name, 'order_items' AS table_name, count(order_item_id) - count(DISTINCT order_item_id) AS value FROM bronze_order_items
UNION ALL SELECT 'NO_DUPLICATE_PRODUCT_IDS' AS expectation_name, 'products' AS table_name, count(product_id) - count(DISTINCT product_id) AS value FROM bronze_products
UNION ALL SELECT 'NO_DUPLICATE_SHIPMENT_IDS' AS expectation_name, 'shipments' AS table_name, count(shipment_id) - count(DISTINCT shipment_id) AS value FROM bronze_shipments
UNION ALL SELECT 'ALL_AMOUNTS_POSITIVE' AS expectation_name, 'orders' AS table_name, count(*) FILTER (WHERE total_amount < 0) AS value FROM bronze_orders
UNION ALL SELECT 'ALL_PAYMENT_AMOUNTS_POSITIVE' AS expectation_name, 'payments' AS table_name, count(*) FILTER (WHERE amount < 0) AS value FROM bronze_payments
UNION ALL SELECT 'ALL_ORDERS_HAVE_CUSTOMERS', 'orders', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL)) FROM bronze_orders
) t
