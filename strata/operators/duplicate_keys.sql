-- duplicate_keys: key values (NULL as one value) occurring in more than one row.
SELECT 'orders' AS table_name, order_id AS key_value, count(*) AS occurrences FROM bronze_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'customers', customer_id, count(*) FROM bronze_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM bronze_products GROUP BY product_id HAVING count(*) > 1
