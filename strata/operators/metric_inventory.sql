-- metric_inventory: bindings on the twelve monitored tables.
SELECT table_schema, ref_entity_name, metric_name, ref_arguments, schedule, schedule_status
FROM metric_bindings
WHERE (table_schema, ref_entity_name) IN (
    ('BRONZE', 'CUSTOMERS'), ('BRONZE', 'ORDERS'), ('BRONZE', 'PRODUCTS'), ('BRONZE', 'ORDER_ITEMS'),
    ('BRONZE', 'PAYMENTS'), ('BRONZE', 'SHIPMENTS'), ('SILVER', 'STG_CUSTOMERS'), ('SILVER', 'STG_ORDERS'),
    ('SILVER', 'STG_PRODUCTS'), ('GOLD', 'DIM_CUSTOMERS'), ('GOLD', 'DIM_PRODUCTS'), ('GOLD', 'FACT_SALES'))
