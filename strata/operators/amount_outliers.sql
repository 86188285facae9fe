-- amount_outliers: orders outside the interquartile fences (exact interpolated quartiles).
WITH stg_orders AS (
    SELECT
        order_id,
        customer_id,
        order_date,
        upper(trim(status)) AS status,
        lower(trim(sales_channel)) AS channel,
        total_amount,
        CAST(datediff('day', order_date, DATE '2025-01-01') AS INTEGER) AS days_since_order,
        total_amount > 5000 AS is_high_value,
        strftime(order_date, '%a') AS order_day_of_week,
        COALESCE(dayofweek(order_date) IN (0, 6), false) AS is_weekend_order
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount >= 0
),
q AS (
    SELECT quantile_cont(CAST(total_amount AS DECIMAL(38,6)), 0.25) AS q1, quantile_cont(CAST(total_amount AS DECIMAL(38,6)), 0.75) AS q3 FROM stg_orders
),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT 'STG_ORDERS' AS table_name, CAST(order_id AS VARCHAR) AS record_id, 'AMOUNT_OUTLIER' AS anomaly_type,
    'Amount $' || CAST(total_amount AS VARCHAR) || ' outside IQR bounds [$' || CAST(CAST(round_even(lo, 2) AS DECIMAL(38,2)) AS VARCHAR) || ', $' || CAST(CAST(round_even(hi, 2) AS DECIMAL(38,2)) AS VARCHAR) || ']' AS details
FROM stg_orders, f WHERE total_amount < lo OR total_amount > hi
