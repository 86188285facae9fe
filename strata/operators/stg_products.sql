-- stg_products: Silver cleaning of the Bronze feed, as the Spark model defines it.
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
