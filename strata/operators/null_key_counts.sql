-- null_key_counts: Bronze rows missing required key columns.
SELECT check_name, table_name, columns, value, value = 0 AS passed FROM (
    SELECT 'null_order_keys' AS check_name, 'orders' AS table_name, 'order_id, customer_id' AS columns,
        count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS value FROM bronze_orders
    UNION ALL SELECT 'null_customer_keys', 'customers', 'customer_id, email',
        count(*) FILTER (WHERE customer_id IS NULL OR email IS NULL) FROM bronze_customers
    UNION ALL SELECT 'null_product_id', 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM bronze_products
    UNION ALL SELECT 'null_item_order_id', 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM bronze_order_items
    UNION ALL SELECT 'null_payment_order_id', 'payments', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM bronze_payments
    UNION ALL SELECT 'null_shipment_order_id', 'shipments', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM bronze_shipments
) t
