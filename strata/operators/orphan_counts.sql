-- orphan_counts: Bronze child rows whose parent row is missing.
SELECT 'orders' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
    count(*) FILTER (WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bronze_customers y WHERE y.customer_id = x.customer_id)) AS orphans_skip_null,
    count(*) FILTER (WHERE x.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_customers y WHERE y.customer_id = x.customer_id)) AS orphans_with_null
FROM bronze_orders x
UNION ALL
SELECT 'order_items' AS child_table, 'order_id' AS child_column, 'orders' AS parent_table,
    count(*) FILTER (WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bronze_orders y WHERE y.order_id = x.order_id)) AS orphans_skip_null,
    count(*) FILTER (WHERE x.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_orders y WHERE y.order_id = x.order_id)) AS orphans_with_null
FROM bronze_order_items x
UNION ALL
SELECT 'order_items' AS child_table, 'product_id' AS child_column, 'products' AS parent_table,
    count(*) FILTER (WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bronze_products y WHERE y.product_id = x.product_id)) AS orphans_skip_null,
    count(*) FILTER (WHERE x.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_products y WHERE y.product_id = x.product_id)) AS orphans_with_null
FROM bronze_order_items x
UNION ALL
SELECT 'payments' AS child_table, 'order_id' AS child_column, 'orders' AS parent_table,
    count(*) FILTER (WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bronze_orders y WHERE y.order_id = x.order_id)) AS orphans_skip_null,
    count(*) FILTER (WHERE x.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_orders y WHERE y.order_id = x.order_id)) AS orphans_with_null
FROM bronze_payments x
UNION ALL
SELECT 'shipments' AS child_table, 'order_id' AS child_column, 'orders' AS parent_table,
    count(*) FILTER (WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bronze_orders y WHERE y.order_id = x.order_id)) AS orphans_skip_null,
    count(*) FILTER (WHERE x.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_orders y WHERE y.order_id = x.order_id)) AS orphans_with_null
FROM bronze_shipments x
