-- order_shipment_rollup: one row per order id over its Silver child rows.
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
)
SELECT
    order_id,
    min(ship_date) AS first_ship_date,
    max(delivery_date) AS last_delivery_date,
    max(status) AS shipment_status,
    avg(delivery_days) AS avg_delivery_days,
    COALESCE(bool_or(is_delayed), false) AS has_delayed_shipment,
    max(shipping_speed) AS slowest_shipping_speed
FROM stg_shipments
GROUP BY order_id
