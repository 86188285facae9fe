-- orders_change_feed: bag difference of the prior and current Bronze orders snapshots.
WITH o AS (SELECT order_id, customer_id, order_date, status, sales_channel, total_amount, count(*) AS m FROM bronze_orders_prior GROUP BY ALL),
n AS (SELECT order_id, customer_id, order_date, status, sales_channel, total_amount, count(*) AS k FROM bronze_orders GROUP BY ALL),
d AS (
    SELECT COALESCE(n.order_id, o.order_id) AS order_id, COALESCE(n.customer_id, o.customer_id) AS customer_id,
        COALESCE(n.order_date, o.order_date) AS order_date, COALESCE(n.status, o.status) AS status,
        COALESCE(n.sales_channel, o.sales_channel) AS sales_channel, COALESCE(n.total_amount, o.total_amount) AS total_amount,
        COALESCE(n.k, 0) - COALESCE(o.m, 0) AS diff
    FROM n FULL OUTER JOIN o
      ON n.order_id IS NOT DISTINCT FROM o.order_id AND n.customer_id IS NOT DISTINCT FROM o.customer_id
     AND n.order_date IS NOT DISTINCT FROM o.order_date AND n.status IS NOT DISTINCT FROM o.status
     AND n.sales_channel IS NOT DISTINCT FROM o.sales_channel AND n.total_amount IS NOT DISTINCT FROM o.total_amount
),
f AS (
    SELECT CASE WHEN diff > 0 THEN 'INSERT' ELSE 'DELETE' END AS action, d.* EXCLUDE (diff)
    FROM d, range(CAST(abs(diff) AS BIGINT)) r WHERE diff <> 0
),
u AS (SELECT order_id FROM f WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT action) = 2)
SELECT action, f.order_id IS NOT NULL AND f.order_id IN (SELECT order_id FROM u) AS is_update,
    order_id, customer_id, order_date, status, sales_channel, total_amount
FROM f
