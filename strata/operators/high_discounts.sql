-- high_discounts: order lines discounted by more than half.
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
