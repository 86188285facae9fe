-- dormant_customers: customers over a year old with no dated order in 90 days.
WITH stg_customers AS (
    SELECT
        customer_id,
        trim(first_name) AS first_name,
        trim(last_name) AS last_name,
        trim(first_name) || ' ' || trim(last_name) AS full_name,
        lower(trim(email)) AS email,
        split_part(lower(trim(email)), '@', 2) AS email_domain,
        trim(phone) AS phone,
        trim(city) AS city,
        upper(trim(state)) AS state,
        trim(zip_code) AS zip_code,
        upper(trim(segment)) AS segment,
        created_at,
        CAST(datediff('day', CAST(created_at AS DATE), DATE '2025-01-01') AS INTEGER) AS customer_tenure_days,
        COALESCE(datediff('day', CAST(created_at AS DATE), DATE '2025-01-01') <= 365, false) AS is_active
    FROM bronze_customers
    WHERE customer_id IS NOT NULL AND email IS NOT NULL
),
stg_orders AS (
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
SELECT 'STG_CUSTOMERS' AS table_name, CAST(c.customer_id AS VARCHAR) AS record_id, 'DORMANT_CUSTOMER' AS anomaly_type,
    'Tenure >365 days with no orders in last 90 days' AS details
FROM stg_customers c LEFT JOIN (SELECT customer_id, max(order_date) AS last_order FROM stg_orders GROUP BY customer_id) l
    ON c.customer_id = l.customer_id
WHERE c.customer_tenure_days > 365 AND (l.last_order IS NULL OR datediff('day', l.last_order, DATE '2025-01-01') > 90)
