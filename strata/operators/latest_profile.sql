-- latest_profile: rows of the newest (only) profiling run.
WITH profile AS (
    SELECT 'CUSTOMERS' AS table_name, '*' AS column_name, 'ROW_COUNT' AS metric, CAST(count(*) AS VARCHAR) AS metric_value FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'CUSTOMER_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'CUSTOMER_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'CUSTOMER_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT customer_id) + CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'FIRST_NAME', 'NULL_COUNT', CAST(count(*) FILTER (WHERE first_name IS NULL) AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'FIRST_NAME', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE first_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'FIRST_NAME', 'DISTINCT_COUNT', CAST(count(DISTINCT first_name) + CASE WHEN count(*) FILTER (WHERE first_name IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'LAST_NAME', 'NULL_COUNT', CAST(count(*) FILTER (WHERE last_name IS NULL) AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'LAST_NAME', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE last_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'LAST_NAME', 'DISTINCT_COUNT', CAST(count(DISTINCT last_name) + CASE WHEN count(*) FILTER (WHERE last_name IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'EMAIL', 'NULL_COUNT', CAST(count(*) FILTER (WHERE email IS NULL) AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'EMAIL', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE email IS NULL)) * 10000 - ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE email IS NULL)) * 10000 - ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE email IS NULL)) * 10000 - ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE email IS NULL)) * 10000 - ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE email IS NULL)) * 10000 - ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE email IS NULL)) * 10000 - ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE email IS NULL)) * 10000 - ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE email IS NULL)) * 10000 - ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE email IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'EMAIL', 'DISTINCT_COUNT', CAST(count(DISTINCT email) + CASE WHEN count(*) FILTER (WHERE email IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'PHONE', 'NULL_COUNT', CAST(count(*) FILTER (WHERE phone IS NULL) AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'PHONE', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE phone IS NULL)) * 10000 - ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE phone IS NULL)) * 10000 - ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE phone IS NULL)) * 10000 - ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE phone IS NULL)) * 10000 - ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE phone IS NULL)) * 10000 - ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE phone IS NULL)) * 10000 - ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE phone IS NULL)) * 10000 - ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE phone IS NULL)) * 10000 - ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE phone IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'PHONE', 'DISTINCT_COUNT', CAST(count(DISTINCT phone) + CASE WHEN count(*) FILTER (WHERE phone IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'CITY', 'NULL_COUNT', CAST(count(*) FILTER (WHERE city IS NULL) AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'CITY', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE city IS NULL)) * 10000 - ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE city IS NULL)) * 10000 - ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE city IS NULL)) * 10000 - ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE city IS NULL)) * 10000 - ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE city IS NULL)) * 10000 - ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE city IS NULL)) * 10000 - ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE city IS NULL)) * 10000 - ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE city IS NULL)) * 10000 - ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE city IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'CITY', 'DISTINCT_COUNT', CAST(count(DISTINCT city) + CASE WHEN count(*) FILTER (WHERE city IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'STATE', 'NULL_COUNT', CAST(count(*) FILTER (WHERE state IS NULL) AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'STATE', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE state IS NULL)) * 10000 - ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE state IS NULL)) * 10000 - ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE state IS NULL)) * 10000 - ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE state IS NULL)) * 10000 - ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE state IS NULL)) * 10000 - ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE state IS NULL)) * 10000 - ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE state IS NULL)) * 10000 - ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE state IS NULL)) * 10000 - ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE state IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'STATE', 'DISTINCT_COUNT', CAST(count(DISTINCT state) + CASE WHEN count(*) FILTER (WHERE state IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'ZIP_CODE', 'NULL_COUNT', CAST(count(*) FILTER (WHERE zip_code IS NULL) AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'ZIP_CODE', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 - ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 - ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 - ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 - ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 - ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 - ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 - ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 - ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE zip_code IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'ZIP_CODE', 'DISTINCT_COUNT', CAST(count(DISTINCT zip_code) + CASE WHEN count(*) FILTER (WHERE zip_code IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'SEGMENT', 'NULL_COUNT', CAST(count(*) FILTER (WHERE segment IS NULL) AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'SEGMENT', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE segment IS NULL)) * 10000 - ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE segment IS NULL)) * 10000 - ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE segment IS NULL)) * 10000 - ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE segment IS NULL)) * 10000 - ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE segment IS NULL)) * 10000 - ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE segment IS NULL)) * 10000 - ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE segment IS NULL)) * 10000 - ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE segment IS NULL)) * 10000 - ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE segment IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'SEGMENT', 'DISTINCT_COUNT', CAST(count(DISTINCT segment) + CASE WHEN count(*) FILTER (WHERE segment IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'CREATED_AT', 'NULL_COUNT', CAST(count(*) FILTER (WHERE created_at IS NULL) AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'CREATED_AT', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 - ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 - ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 - ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 - ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 - ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 - ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 - ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 - ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE created_at IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_customers
    UNION ALL SELECT 'CUSTOMERS', 'CREATED_AT', 'DISTINCT_COUNT', CAST(count(DISTINCT created_at) + CASE WHEN count(*) FILTER (WHERE created_at IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_customers
    UNION ALL SELECT 'ORDERS' AS table_name, '*' AS column_name, 'ROW_COUNT' AS metric, CAST(count(*) AS VARCHAR) AS metric_value FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'ORDER_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE order_id IS NULL) AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'ORDER_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'ORDER_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT order_id) + CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'CUSTOMER_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'CUSTOMER_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE customer_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'CUSTOMER_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT customer_id) + CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'ORDER_DATE', 'NULL_COUNT', CAST(count(*) FILTER (WHERE order_date IS NULL) AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'ORDER_DATE', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'ORDER_DATE', 'DISTINCT_COUNT', CAST(count(DISTINCT order_date) + CASE WHEN count(*) FILTER (WHERE order_date IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'STATUS', 'NULL_COUNT', CAST(count(*) FILTER (WHERE status IS NULL) AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'STATUS', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'STATUS', 'DISTINCT_COUNT', CAST(count(DISTINCT status) + CASE WHEN count(*) FILTER (WHERE status IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'SALES_CHANNEL', 'NULL_COUNT', CAST(count(*) FILTER (WHERE sales_channel IS NULL) AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'SALES_CHANNEL', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 - ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 - ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 - ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 - ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 - ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 - ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 - ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 - ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE sales_channel IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'SALES_CHANNEL', 'DISTINCT_COUNT', CAST(count(DISTINCT sales_channel) + CASE WHEN count(*) FILTER (WHERE sales_channel IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'TOTAL_AMOUNT', 'NULL_COUNT', CAST(count(*) FILTER (WHERE total_amount IS NULL) AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'TOTAL_AMOUNT', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE total_amount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_orders
    UNION ALL SELECT 'ORDERS', 'TOTAL_AMOUNT', 'DISTINCT_COUNT', CAST(count(DISTINCT total_amount) + CASE WHEN count(*) FILTER (WHERE total_amount IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_orders
    UNION ALL SELECT 'ORDER_ITEMS' AS table_name, '*' AS column_name, 'ROW_COUNT' AS metric, CAST(count(*) AS VARCHAR) AS metric_value FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'ORDER_ITEM_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'ORDER_ITEM_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_item_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'ORDER_ITEM_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT order_item_id) + CASE WHEN count(*) FILTER (WHERE order_item_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'ORDER_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE order_id IS NULL) AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'ORDER_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'ORDER_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT order_id) + CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'PRODUCT_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE product_id IS NULL) AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'PRODUCT_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'PRODUCT_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT product_id) + CASE WHEN count(*) FILTER (WHERE product_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'QUANTITY', 'NULL_COUNT', CAST(count(*) FILTER (WHERE quantity IS NULL) AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'QUANTITY', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE quantity IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'QUANTITY', 'DISTINCT_COUNT', CAST(count(DISTINCT quantity) + CASE WHEN count(*) FILTER (WHERE quantity IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'UNIT_PRICE', 'NULL_COUNT', CAST(count(*) FILTER (WHERE unit_price IS NULL) AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'UNIT_PRICE', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE unit_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'UNIT_PRICE', 'DISTINCT_COUNT', CAST(count(DISTINCT unit_price) + CASE WHEN count(*) FILTER (WHERE unit_price IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'DISCOUNT', 'NULL_COUNT', CAST(count(*) FILTER (WHERE discount IS NULL) AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'DISCOUNT', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE discount IS NULL)) * 10000 - ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE discount IS NULL)) * 10000 - ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE discount IS NULL)) * 10000 - ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE discount IS NULL)) * 10000 - ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE discount IS NULL)) * 10000 - ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE discount IS NULL)) * 10000 - ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE discount IS NULL)) * 10000 - ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE discount IS NULL)) * 10000 - ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE discount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_order_items
    UNION ALL SELECT 'ORDER_ITEMS', 'DISCOUNT', 'DISTINCT_COUNT', CAST(count(DISTINCT discount) + CASE WHEN count(*) FILTER (WHERE discount IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_order_items
    UNION ALL SELECT 'PRODUCTS' AS table_name, '*' AS column_name, 'ROW_COUNT' AS metric, CAST(count(*) AS VARCHAR) AS metric_value FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'PRODUCT_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE product_id IS NULL) AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'PRODUCT_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'PRODUCT_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT product_id) + CASE WHEN count(*) FILTER (WHERE product_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'PRODUCT_NAME', 'NULL_COUNT', CAST(count(*) FILTER (WHERE product_name IS NULL) AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'PRODUCT_NAME', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 - ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE product_name IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'PRODUCT_NAME', 'DISTINCT_COUNT', CAST(count(DISTINCT product_name) + CASE WHEN count(*) FILTER (WHERE product_name IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'CATEGORY', 'NULL_COUNT', CAST(count(*) FILTER (WHERE category IS NULL) AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'CATEGORY', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE category IS NULL)) * 10000 - ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE category IS NULL)) * 10000 - ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE category IS NULL)) * 10000 - ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE category IS NULL)) * 10000 - ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE category IS NULL)) * 10000 - ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE category IS NULL)) * 10000 - ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE category IS NULL)) * 10000 - ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE category IS NULL)) * 10000 - ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE category IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'CATEGORY', 'DISTINCT_COUNT', CAST(count(DISTINCT category) + CASE WHEN count(*) FILTER (WHERE category IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'SUBCATEGORY', 'NULL_COUNT', CAST(count(*) FILTER (WHERE subcategory IS NULL) AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'SUBCATEGORY', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 - ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 - ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 - ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 - ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 - ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 - ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 - ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 - ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE subcategory IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'SUBCATEGORY', 'DISTINCT_COUNT', CAST(count(DISTINCT subcategory) + CASE WHEN count(*) FILTER (WHERE subcategory IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'BRAND', 'NULL_COUNT', CAST(count(*) FILTER (WHERE brand IS NULL) AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'BRAND', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE brand IS NULL)) * 10000 - ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE brand IS NULL)) * 10000 - ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE brand IS NULL)) * 10000 - ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE brand IS NULL)) * 10000 - ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE brand IS NULL)) * 10000 - ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE brand IS NULL)) * 10000 - ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE brand IS NULL)) * 10000 - ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE brand IS NULL)) * 10000 - ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE brand IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'BRAND', 'DISTINCT_COUNT', CAST(count(DISTINCT brand) + CASE WHEN count(*) FILTER (WHERE brand IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'LIST_PRICE', 'NULL_COUNT', CAST(count(*) FILTER (WHERE list_price IS NULL) AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'LIST_PRICE', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE list_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'LIST_PRICE', 'DISTINCT_COUNT', CAST(count(DISTINCT list_price) + CASE WHEN count(*) FILTER (WHERE list_price IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'COST_PRICE', 'NULL_COUNT', CAST(count(*) FILTER (WHERE cost_price IS NULL) AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'COST_PRICE', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 - ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE cost_price IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'COST_PRICE', 'DISTINCT_COUNT', CAST(count(DISTINCT cost_price) + CASE WHEN count(*) FILTER (WHERE cost_price IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'STOCK_QUANTITY', 'NULL_COUNT', CAST(count(*) FILTER (WHERE stock_quantity IS NULL) AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'STOCK_QUANTITY', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 - ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE stock_quantity IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_products
    UNION ALL SELECT 'PRODUCTS', 'STOCK_QUANTITY', 'DISTINCT_COUNT', CAST(count(DISTINCT stock_quantity) + CASE WHEN count(*) FILTER (WHERE stock_quantity IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_products
    UNION ALL SELECT 'PAYMENTS' AS table_name, '*' AS column_name, 'ROW_COUNT' AS metric, CAST(count(*) AS VARCHAR) AS metric_value FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'PAYMENT_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE payment_id IS NULL) AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'PAYMENT_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'PAYMENT_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT payment_id) + CASE WHEN count(*) FILTER (WHERE payment_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'ORDER_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE order_id IS NULL) AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'ORDER_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'ORDER_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT order_id) + CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'PAYMENT_METHOD', 'NULL_COUNT', CAST(count(*) FILTER (WHERE payment_method IS NULL) AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'PAYMENT_METHOD', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_method IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'PAYMENT_METHOD', 'DISTINCT_COUNT', CAST(count(DISTINCT payment_method) + CASE WHEN count(*) FILTER (WHERE payment_method IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'AMOUNT', 'NULL_COUNT', CAST(count(*) FILTER (WHERE amount IS NULL) AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'AMOUNT', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE amount IS NULL)) * 10000 - ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE amount IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'AMOUNT', 'DISTINCT_COUNT', CAST(count(DISTINCT amount) + CASE WHEN count(*) FILTER (WHERE amount IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'PAYMENT_DATE', 'NULL_COUNT', CAST(count(*) FILTER (WHERE payment_date IS NULL) AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'PAYMENT_DATE', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE payment_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'PAYMENT_DATE', 'DISTINCT_COUNT', CAST(count(DISTINCT payment_date) + CASE WHEN count(*) FILTER (WHERE payment_date IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'STATUS', 'NULL_COUNT', CAST(count(*) FILTER (WHERE status IS NULL) AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'STATUS', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_payments
    UNION ALL SELECT 'PAYMENTS', 'STATUS', 'DISTINCT_COUNT', CAST(count(DISTINCT status) + CASE WHEN count(*) FILTER (WHERE status IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_payments
    UNION ALL SELECT 'SHIPMENTS' AS table_name, '*' AS column_name, 'ROW_COUNT' AS metric, CAST(count(*) AS VARCHAR) AS metric_value FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'SHIPMENT_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE shipment_id IS NULL) AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'SHIPMENT_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE shipment_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'SHIPMENT_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT shipment_id) + CASE WHEN count(*) FILTER (WHERE shipment_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'ORDER_ID', 'NULL_COUNT', CAST(count(*) FILTER (WHERE order_id IS NULL) AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'ORDER_ID', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 - ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE order_id IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'ORDER_ID', 'DISTINCT_COUNT', CAST(count(DISTINCT order_id) + CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'CARRIER', 'NULL_COUNT', CAST(count(*) FILTER (WHERE carrier IS NULL) AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'CARRIER', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 - ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 - ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 - ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 - ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 - ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 - ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 - ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 - ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE carrier IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'CARRIER', 'DISTINCT_COUNT', CAST(count(DISTINCT carrier) + CASE WHEN count(*) FILTER (WHERE carrier IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'TRACKING_NUMBER', 'NULL_COUNT', CAST(count(*) FILTER (WHERE tracking_number IS NULL) AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'TRACKING_NUMBER', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 - ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 - ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 - ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 - ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 - ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 - ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 - ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 - ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE tracking_number IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'TRACKING_NUMBER', 'DISTINCT_COUNT', CAST(count(DISTINCT tracking_number) + CASE WHEN count(*) FILTER (WHERE tracking_number IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'SHIP_DATE', 'NULL_COUNT', CAST(count(*) FILTER (WHERE ship_date IS NULL) AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'SHIP_DATE', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE ship_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'SHIP_DATE', 'DISTINCT_COUNT', CAST(count(DISTINCT ship_date) + CASE WHEN count(*) FILTER (WHERE ship_date IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'DELIVERY_DATE', 'NULL_COUNT', CAST(count(*) FILTER (WHERE delivery_date IS NULL) AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'DELIVERY_DATE', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 - ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE delivery_date IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'DELIVERY_DATE', 'DISTINCT_COUNT', CAST(count(DISTINCT delivery_date) + CASE WHEN count(*) FILTER (WHERE delivery_date IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'STATUS', 'NULL_COUNT', CAST(count(*) FILTER (WHERE status IS NULL) AS VARCHAR) FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'STATUS', 'NULL_PCT', CASE WHEN (count(*)) = 0 THEN '0.0' ELSE CAST((((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) // 100 AS VARCHAR) || '.' || CASE WHEN (((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 10 = 0 THEN CAST(((((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100) // 10 AS VARCHAR) ELSE lpad(CAST((((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) + CASE WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) > (count(*)) THEN 1 WHEN 2 * ((count(*) FILTER (WHERE status IS NULL)) * 10000 - ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) * (count(*))) = (count(*)) THEN ((count(*) FILTER (WHERE status IS NULL)) * 10000 // (count(*))) % 2 ELSE 0 END) % 100 AS VARCHAR), 2, '0') END END FROM bronze_shipments
    UNION ALL SELECT 'SHIPMENTS', 'STATUS', 'DISTINCT_COUNT', CAST(count(DISTINCT status) + CASE WHEN count(*) FILTER (WHERE status IS NULL) > 0 THEN 1 ELSE 0 END AS VARCHAR) FROM bronze_shipments
)
SELECT table_name, column_name, metric, metric_value FROM profile
