-- tag_coverage: the 23 maintained tables against the four table tags.
WITH cur AS (
    SELECT object_schema, object_name, column_name, tag_name, tag_value FROM (
        SELECT upper(object_schema) AS object_schema, upper(object_name) AS object_name, upper(column_name) AS column_name,
            upper(tag_name) AS tag_name, tag_value,
            row_number() OVER (PARTITION BY upper(object_schema), upper(object_name), upper(column_name), upper(tag_name)
                               ORDER BY assigned_at DESC, tag_value DESC NULLS LAST) AS rn
        FROM tag_assignments
    ) t WHERE rn = 1 AND tag_value IS NOT NULL
),
inv(table_schema, table_name) AS (VALUES
    ('BRONZE', 'CUSTOMERS'), ('BRONZE', 'ORDERS'), ('BRONZE', 'ORDER_ITEMS'), ('BRONZE', 'PRODUCTS'), ('BRONZE', 'PAYMENTS'),
    ('BRONZE', 'SHIPMENTS'), ('BRONZE', 'DATA_PROFILE_LOG'),
    ('SILVER', 'STG_CUSTOMERS'), ('SILVER', 'STG_ORDERS'), ('SILVER', 'STG_ORDER_ITEMS'), ('SILVER', 'STG_PRODUCTS'),
    ('SILVER', 'STG_PAYMENTS'), ('SILVER', 'STG_SHIPMENTS'), ('SILVER', 'ANOMALY_FLAGS'),
    ('GOLD', 'DIM_CUSTOMERS'), ('GOLD', 'DIM_PRODUCTS'), ('GOLD', 'DIM_DATES'), ('GOLD', 'FACT_SALES'),
    ('GOLD', 'FACT_DAILY_REVENUE'), ('GOLD', 'FACT_PAYMENT_SUMMARY'), ('GOLD', 'FACT_SHIPMENT_PERFORMANCE'),
    ('GOLD', 'CUSTOMER_RFM_SCORES'), ('GOLD', 'PIPELINE_RUN_SUMMARY')),
tags(tag_name) AS (VALUES ('PIPELINE_LAYER'), ('DATA_CLASSIFICATION'), ('DATA_DOMAIN'), ('QUALITY_TIER'))
SELECT i.table_schema, i.table_name, t.tag_name, COALESCE(c.tag_value, 'MISSING') AS tag_value, c.tag_value IS NOT NULL AS present
FROM inv i CROSS JOIN tags t
LEFT JOIN cur c ON c.column_name IS NULL AND c.object_schema = i.table_schema AND c.object_name = i.table_name AND c.tag_name = t.tag_name
