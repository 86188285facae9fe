-- dim_dates: every day from the first to the last Silver order date.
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
SELECT
    d AS date_key,
    d AS full_date,
    CAST(dayofweek(d) AS INTEGER) AS day_of_week,
    strftime(d, '%a') AS day_name,
    dayofweek(d) IN (0, 6) AS is_weekend,
    CAST(day(d) AS INTEGER) AS day_of_month,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year,
    CAST(month(d) AS INTEGER) AS month_num,
    strftime(d, '%b') AS month_name,
    CAST(quarter(d) AS INTEGER) AS quarter_num,
    'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
    CAST(year(d) AS INTEGER) AS year_num,
    CASE WHEN month(d) BETWEEN 4 AND 6 THEN 'FQ1' WHEN month(d) BETWEEN 7 AND 9 THEN 'FQ2'
         WHEN month(d) BETWEEN 10 AND 12 THEN 'FQ3' ELSE 'FQ4' END AS fiscal_quarter,
    CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
    last_day(d) AS last_day_of_month
FROM (
    SELECT CAST(g AS DATE) AS d
    FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM stg_orders) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)
    WHERE b.lo IS NOT NULL
) days
