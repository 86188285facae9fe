-- route_landing_files: each landing file's feed by whole-path pattern, first match wins.
SELECT file_path,
    CASE WHEN regexp_full_match(file_path, '.*customers.*[.]csv') THEN 'customers'
         WHEN regexp_full_match(file_path, '.*orders[_v0-9]*[.]csv') THEN 'orders'
         WHEN regexp_full_match(file_path, '.*order_items.*[.]csv') THEN 'order_items'
         WHEN regexp_full_match(file_path, '.*products.*[.]csv') THEN 'products'
         WHEN regexp_full_match(file_path, '.*payments.*[.]csv') THEN 'payments'
         WHEN regexp_full_match(file_path, '.*shipments.*[.]csv') THEN 'shipments' END AS entity,
    min(arrived_at) AS arrived_at,
    count(*) AS line_count
FROM landing_lines GROUP BY file_path
