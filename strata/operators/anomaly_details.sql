-- anomaly_details: the newest 500 flags of all three types.
WITH flags AS (
    SELECT * FROM (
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
    ) a
    UNION ALL SELECT * FROM (
        WITH stg_order_items AS (
            SELECT
                order_item_id,
                order_id,
                product_id,
                quantity,
                unit_price,
                CAST(d AS DECIMAL(10,2)) AS discount,
                CAST(gross - d AS DECIMAL(38,2)) AS line_total,
                CASE WHEN gross > 0 THEN (CAST(sign(CAST(d * 100 AS HUGEINT) * 100) * ((abs(CAST(d * 100 AS HUGEINT) * 100) * 200 + (CAST(gross * 100 AS HUGEINT))) // (2 * (CAST(gross * 100 AS HUGEINT)))) AS DOUBLE) / 100) ELSE 0.0 END AS discount_pct,
                d > 0 AS is_discounted,
                CAST(gross - d - quantity * COALESCE(cost_price, 0) AS DECIMAL(38,2)) AS item_margin
            FROM (
                SELECT i.*, p.cost_price, COALESCE(i.discount, 0) AS d, i.quantity * i.unit_price AS gross
                FROM bronze_order_items i
                LEFT JOIN (SELECT product_id, cost_price FROM bronze_products WHERE product_id IS NOT NULL) p
                    ON i.product_id = p.product_id
                WHERE i.order_item_id IS NOT NULL AND i.order_id IS NOT NULL AND i.quantity > 0 AND i.unit_price >= 0
            ) x
        )
        SELECT 'STG_ORDER_ITEMS' AS table_name, CAST(order_item_id AS VARCHAR) AS record_id, 'HIGH_DISCOUNT' AS anomaly_type,
            'Discount ' || printf('%.2f', discount_pct) || '% exceeds 50% threshold (order_item_id=' || CAST(order_item_id AS VARCHAR) || ')' AS details
        FROM stg_order_items WHERE discount_pct > 50
    ) h
    UNION ALL SELECT * FROM (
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
    ) d
)
SELECT record_id, anomaly_type, table_name, details, TIMESTAMP '2025-01-01 00:00:00' AS detected_at
FROM flags ORDER BY anomaly_type, table_name, record_id, details LIMIT 500
