-- latest_metric_status: newest measurement per table, metric and arguments.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY table_schema, table_name, metric_name, argument_names
                                 ORDER BY measurement_time DESC, value DESC NULLS LAST) AS rn
    FROM metric_history
)
SELECT table_schema, table_name, metric_name, argument_names, value,
    CASE WHEN value IS NULL THEN NULL
         WHEN metric_name IN ('NULL_COUNT', 'DUPLICATE_COUNT', 'DMF_POSITIVE_AMOUNTS', 'DMF_ORDERS_CUSTOMER_FK')
              THEN CASE WHEN value = 0 THEN 'PASS' ELSE 'FAIL (' || CAST(value AS VARCHAR) || ')' END
         WHEN metric_name = 'ROW_COUNT' THEN CASE WHEN value > 0 THEN 'OK' ELSE 'EMPTY' END
         WHEN metric_name = 'FRESHNESS' THEN CAST(value AS VARCHAR) || 's ago'
         ELSE CAST(value AS VARCHAR) END AS status,
    measurement_time
FROM r WHERE rn = 1
