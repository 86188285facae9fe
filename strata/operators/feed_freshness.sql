-- feed_freshness: whole seconds since each feed's latest file, as of 2025-01-01 00:00:00.
WITH files AS (
    SELECT file_path, min(arrived_at) AS arrived_at,
        CASE WHEN regexp_full_match(file_path, '.*customers.*[.]csv') THEN 'customers'
             WHEN regexp_full_match(file_path, '.*orders[_v0-9]*[.]csv') THEN 'orders'
             WHEN regexp_full_match(file_path, '.*order_items.*[.]csv') THEN 'order_items'
             WHEN regexp_full_match(file_path, '.*products.*[.]csv') THEN 'products'
             WHEN regexp_full_match(file_path, '.*payments.*[.]csv') THEN 'payments'
             WHEN regexp_full_match(file_path, '.*shipments.*[.]csv') THEN 'shipments' END AS entity
    FROM landing_lines GROUP BY file_path
)
SELECT entity, max(arrived_at) AS last_arrival,
    CAST(floor(epoch(TIMESTAMP '2025-01-01 00:00:00') - epoch(max(arrived_at))) AS BIGINT) AS freshness_seconds
FROM files WHERE entity IS NOT NULL AND arrived_at <= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY entity
