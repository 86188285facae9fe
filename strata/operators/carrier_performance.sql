-- carrier_performance: the shipment summary rolled up to carriers.
WITH fact_shipment_performance AS (
    WITH stg_shipments AS (
        SELECT
            shipment_id,
            order_id,
            upper(trim(carrier)) AS carrier,
            trim(tracking_number) AS tracking_number,
            ship_date,
            delivery_date,
            upper(trim(status)) AS status,
            CAST(datediff('day', CAST(ship_date AS DATE), CAST(delivery_date AS DATE)) AS INTEGER) AS delivery_days,
            COALESCE(datediff('day', CAST(ship_date AS DATE), CAST(delivery_date AS DATE)) > 7, false) AS is_delayed,
            COALESCE(upper(trim(status)) = 'DELIVERED', false) AS is_delivered,
            CASE WHEN delivery_date IS NULL THEN 'PENDING'
                 WHEN datediff('day', CAST(ship_date AS DATE), CAST(delivery_date AS DATE)) <= 1 THEN 'SAME_DAY'
                 WHEN datediff('day', CAST(ship_date AS DATE), CAST(delivery_date AS DATE)) <= 3 THEN 'FAST'
                 WHEN datediff('day', CAST(ship_date AS DATE), CAST(delivery_date AS DATE)) <= 7 THEN 'STANDARD'
                 ELSE 'SLOW' END AS shipping_speed
        FROM bronze_shipments
        WHERE shipment_id IS NOT NULL AND order_id IS NOT NULL AND ship_date IS NOT NULL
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
    ),
    stg_customers AS (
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
    )
    SELECT
        s.shipment_id, s.order_id, o.customer_id,
        c.segment AS customer_segment, c.state AS customer_state,
        o.channel AS order_channel, o.total_amount AS order_value, o.is_high_value AS is_high_value_order, o.order_date,
        s.ship_date, s.delivery_date, s.carrier, s.status AS shipment_status, s.tracking_number,
        s.delivery_days, s.is_delayed, s.is_delivered, s.shipping_speed,
        CAST(datediff('day', o.order_date, CAST(s.ship_date AS DATE)) AS INTEGER) AS days_order_to_ship,
        CAST(datediff('day', o.order_date, CAST(s.delivery_date AS DATE)) AS INTEGER) AS days_order_to_delivery,
        CAST(date_trunc('month', s.ship_date) AS DATE) AS ship_month,
        CAST(year(s.ship_date) AS INTEGER) AS ship_year
    FROM stg_shipments s
    JOIN stg_orders o ON s.order_id = o.order_id
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
),
ss AS (
    SELECT carrier, shipment_status, shipping_speed, count(*) AS shipment_count, avg(delivery_days) AS avg_delivery_days,
        avg(days_order_to_ship) AS avg_days_to_ship, count(*) FILTER (WHERE is_delayed) AS delayed_count,
        count(*) FILTER (WHERE is_delivered) AS delivered_count
    FROM fact_shipment_performance GROUP BY carrier, shipment_status, shipping_speed
)
SELECT carrier, CAST(sum(shipment_count) AS BIGINT) AS shipment_count, CAST(sum(delivered_count) AS BIGINT) AS delivered_count,
    CAST(sum(delayed_count) AS BIGINT) AS delayed_count, avg(avg_delivery_days) AS avg_delivery_days,
    CAST(sum(delivered_count) - sum(delayed_count) AS DOUBLE) / greatest(sum(delivered_count), 1) * 100 AS on_time_pct
FROM ss GROUP BY carrier
