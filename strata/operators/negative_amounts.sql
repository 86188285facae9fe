-- negative_amounts: Bronze rows with a negative money amount.
SELECT table_name, column_name, value, value = 0 AS passed FROM (
    SELECT 'orders' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount < 0) AS value FROM bronze_orders
    UNION ALL SELECT 'payments', 'amount', count(*) FILTER (WHERE amount < 0) FROM bronze_payments
) t
