-- stg_customers: Silver cleaning of the Bronze feed, as the Spark model defines it.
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
