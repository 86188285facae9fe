-- category_revenue: product revenue per category.
WITH dim_products AS (
    WITH stg_products AS (
        SELECT
            product_id,
            trim(product_name) AS product_name,
            upper(trim(category)) AS category,
            upper(trim(subcategory)) AS subcategory,
            trim(brand) AS brand,
            list_price AS unit_price,
            cost_price,
            stock_quantity,
            CAST(list_price - cost_price AS DECIMAL(11,2)) AS profit_margin,
            (CAST(sign(CAST((list_price - cost_price) * 100 AS HUGEINT) * 100) * ((abs(CAST((list_price - cost_price) * 100 AS HUGEINT) * 100) * 200 + (CAST(list_price * 100 AS HUGEINT))) // (2 * (CAST(list_price * 100 AS HUGEINT)))) AS DOUBLE) / 100) AS margin_pct,
            CASE WHEN list_price < 200 THEN 'BUDGET' WHEN list_price < 500 THEN 'MID_RANGE'
                 WHEN list_price < 800 THEN 'PREMIUM' ELSE 'LUXURY' END AS price_tier,
            COALESCE(stock_quantity < 100, false) AS is_low_stock
        FROM bronze_products
        WHERE product_id IS NOT NULL AND list_price > 0 AND cost_price >= 0
    ),
    stg_order_items AS (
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
    ps AS (
        SELECT oi.product_id,
            count(DISTINCT oi.order_id) AS orders,
            sum(oi.quantity) AS units,
            sum(oi.line_total) AS revenue,
            sum(oi.item_margin) AS margin,
            avg(oi.unit_price) AS avg_price,
            avg(oi.discount) AS avg_disc,
            avg(oi.discount_pct) AS avg_disc_pct,
            sum(CASE WHEN oi.is_discounted THEN oi.quantity ELSE 0 END) AS disc_units,
            sum(CASE WHEN o.status = 'RETURNED' THEN oi.line_total ELSE 0 END) AS returned,
            min(o.order_date) AS first_sold_date,
            max(o.order_date) AS last_sold_date
        FROM stg_order_items oi JOIN stg_orders o ON oi.order_id = o.order_id
        GROUP BY oi.product_id
    ),
    j AS (
        SELECT p.*, ps.*, COALESCE(ps.units, 0) AS u, COALESCE(datediff('day', ps.first_sold_date, ps.last_sold_date), 0) AS sp,
            COALESCE(ps.revenue, 0) AS rev
        FROM stg_products p LEFT JOIN ps ON p.product_id = ps.product_id
    )
    SELECT
        j.product_id, product_name, category, subcategory, brand, unit_price, cost_price, profit_margin, margin_pct,
        price_tier, stock_quantity, is_low_stock,
        CAST(u AS BIGINT) AS total_units_sold,
        CAST(rev AS DECIMAL(38,2)) AS total_revenue,
        CAST(COALESCE(margin, 0) AS DECIMAL(38,2)) AS total_margin,
        CAST(COALESCE(orders, 0) AS BIGINT) AS orders_with_product,
        COALESCE(avg_price, 0) AS avg_selling_price,
        COALESCE(avg_disc, 0) AS avg_discount,
        COALESCE(avg_disc_pct, 0) AS avg_discount_pct,
        CAST(COALESCE(disc_units, 0) AS BIGINT) AS discounted_units,
        COALESCE(CASE WHEN orders > 0 THEN (CAST(sign(CAST(u AS HUGEINT)) * ((abs(CAST(u AS HUGEINT)) * 200 + (CAST(orders AS HUGEINT))) // (2 * (CAST(orders AS HUGEINT)))) AS DOUBLE) / 100) END, 0) AS avg_units_per_order,
        first_sold_date, last_sold_date,
        CAST(sp AS INTEGER) AS selling_span_days,
        CAST(COALESCE(returned, 0) AS DECIMAL(38,2)) AS returned_revenue,
        CASE WHEN u > 0 AND stock_quantity > 0 THEN (CAST(sign(CAST(u AS HUGEINT)) * ((abs(CAST(u AS HUGEINT)) * 200 + (CAST(stock_quantity AS HUGEINT))) // (2 * (CAST(stock_quantity AS HUGEINT)))) AS DOUBLE) / 100) ELSE 0.0 END AS inventory_turnover,
        CASE WHEN u > 0 AND sp > 0 THEN (CAST(sign(CAST(stock_quantity * sp AS HUGEINT)) * ((abs(CAST(stock_quantity * sp AS HUGEINT)) * 2 + (CAST(u AS HUGEINT))) // (2 * (CAST(u AS HUGEINT)))) AS DOUBLE) / 1) END AS days_of_stock_remaining,
        CASE WHEN rev > 50000 THEN 'TOP_SELLER' WHEN rev > 10000 THEN 'STRONG' WHEN rev > 0 THEN 'ACTIVE' ELSE 'NO_SALES' END AS sales_tier
    FROM j
)
SELECT category, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue FROM dim_products GROUP BY category
