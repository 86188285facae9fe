-- quality_scorecard: passing and failing latest statuses, and all history rows.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY table_schema, table_name, metric_name, argument_names
                                 ORDER BY measurement_time DESC, value DESC NULLS LAST) AS rn
    FROM metric_history
),
s AS (
    SELECT CASE WHEN value IS NULL THEN NULL
         WHEN metric_name IN ('NULL_COUNT', 'DUPLICATE_COUNT', 'DMF_POSITIVE_AMOUNTS', 'DMF_ORDERS_CUSTOMER_FK')
              THEN CASE WHEN value = 0 THEN 'PASS' ELSE 'FAIL' END
         WHEN metric_name = 'ROW_COUNT' THEN CASE WHEN value > 0 THEN 'OK' ELSE 'EMPTY' END
         ELSE 'OTHER' END AS status
    FROM r WHERE rn = 1
)
SELECT count(*) FILTER (WHERE status IN ('PASS', 'OK')) AS passing,
       count(*) FILTER (WHERE status = 'FAIL') AS failing,
       (SELECT count(*) FROM metric_history) AS total_results
FROM s
