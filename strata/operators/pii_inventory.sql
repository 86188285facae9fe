-- pii_inventory: PII columns and how many each layer holds.
WITH cur AS (
    SELECT object_schema, object_name, column_name, tag_name, tag_value FROM (
        SELECT upper(object_schema) AS object_schema, upper(object_name) AS object_name, upper(column_name) AS column_name,
            upper(tag_name) AS tag_name, tag_value,
            row_number() OVER (PARTITION BY upper(object_schema), upper(object_name), upper(column_name), upper(tag_name)
                               ORDER BY assigned_at DESC, tag_value DESC NULLS LAST) AS rn
        FROM tag_assignments
    ) t WHERE rn = 1 AND tag_value IS NOT NULL
),
pii AS (SELECT object_schema, object_name, column_name FROM cur
        WHERE column_name IS NOT NULL AND tag_name = 'PII' AND upper(tag_value) = 'TRUE')
SELECT object_schema, object_name, column_name, count(*) OVER (PARTITION BY object_schema) AS layer_pii_columns FROM pii
