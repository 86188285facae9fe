-- metric_trend: the NULL_COUNT history labelled schema.table.
SELECT measurement_time, table_schema || '.' || table_name AS label, argument_names, value
FROM metric_history WHERE metric_name = 'NULL_COUNT'
