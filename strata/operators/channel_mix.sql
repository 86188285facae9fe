-- channel_mix: Silver orders per channel.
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
)
SELECT channel, count(*) AS order_count FROM stg_orders GROUP BY channel
