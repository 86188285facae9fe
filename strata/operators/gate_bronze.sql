-- gate_bronze: Gate 1 checks in order.
WITH v AS (
    SELECT
        (SELECT count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) FROM bronze_orders) AS c1,
        (SELECT count(*) FILTER (WHERE customer_id IS NULL OR email IS NULL) FROM bronze_customers) AS c2,
        (SELECT (count(*) = 0)::INT FROM bronze_customers) + (SELECT (count(*) = 0)::INT FROM bronze_orders)
          + (SELECT (count(*) = 0)::INT FROM bronze_order_items) + (SELECT (count(*) = 0)::INT FROM bronze_products)
          + (SELECT (count(*) = 0)::INT FROM bronze_payments) + (SELECT (count(*) = 0)::INT FROM bronze_shipments) AS c3,
        (SELECT count(*) FROM (SELECT order_id FROM bronze_orders GROUP BY order_id HAVING count(*) > 1)) AS c4,
        (SELECT count(*) FROM (SELECT customer_id FROM bronze_customers GROUP BY customer_id HAVING count(*) > 1)) AS c5,
        (SELECT count(*) FROM (SELECT product_id FROM bronze_products GROUP BY product_id HAVING count(*) > 1)) AS c6
)
SELECT 1 AS gate, check_no, check_name, CAST(value AS BIGINT) AS value, value = 0 AS passed FROM (
    SELECT 1 AS check_no, 'null_order_keys' AS check_name, c1 AS value FROM v
    UNION ALL SELECT 2, 'null_customer_keys', c2 FROM v
    UNION ALL SELECT 3, 'empty_tables', c3 FROM v
    UNION ALL SELECT 4, 'duplicate_order_ids', c4 FROM v
    UNION ALL SELECT 5, 'duplicate_customer_ids', c5 FROM v
    UNION ALL SELECT 6, 'duplicate_product_ids', c6 FROM v
) t
