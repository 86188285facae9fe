-- tag_distribution: tagged tables per schema, tag and value.
WITH cur AS (
    SELECT object_schema, object_name, column_name, tag_name, tag_value FROM (
        SELECT upper(object_schema) AS object_schema, upper(object_name) AS object_name, upper(column_name) AS column_name,
            upper(tag_name) AS tag_name, tag_value,
            row_number() OVER (PARTITION BY upper(object_schema), upper(object_name), upper(column_name), upper(tag_name)
                               ORDER BY assigned_at DESC, tag_value DESC NULLS LAST) AS rn
        FROM tag_assignments
    ) t WHERE rn = 1 AND tag_value IS NOT NULL
)
SELECT object_schema, tag_name, tag_value, count(DISTINCT object_name) AS table_count
FROM cur WHERE column_name IS NULL GROUP BY ALL
