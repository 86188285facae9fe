-- bronze_row_counts: rows of each Bronze feed and whether it is empty.
SELECT table_name, row_count, row_count = 0 AS is_empty FROM (
    SELECT 'customers' AS table_name, count(*) AS row_count FROM bronze_customers
    UNION ALL SELECT 'orders', count(*) FROM bronze_orders
    UNION ALL SELECT 'order_items', count(*) FROM bronze_order_items
    UNION ALL SELECT 'products', count(*) FROM bronze_products
    UNION ALL SELECT 'payments', count(*) FROM bronze_payments
    UNION ALL SELECT 'shipments', count(*) FROM bronze_shipments
) t
