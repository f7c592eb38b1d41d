WITH RECURSIVE links(table_name, row_key, reason, parent_table, parent_key) AS (
    SELECT 'customers', customer_id, reason, NULL, NULL FROM judged_customers
    UNION ALL SELECT 'orders', order_id, reason, 'customers', customer_id FROM judged_orders
    UNION ALL SELECT 'payments', payment_id, reason, 'orders', order_id FROM judged_payments
    UNION ALL SELECT 'delivery', delivery_id, reason, 'orders', order_id FROM judged_delivery
), walk AS (
    SELECT table_name AS start_table, row_key AS start_key, 0 AS depth, *
    FROM links WHERE reason LIKE '% FK'
    UNION ALL
    SELECT start_table, start_key, depth + 1, links.*
    FROM walk JOIN links ON links.table_name = walk.parent_table AND links.row_key = walk.parent_key
    WHERE walk.reason LIKE '% FK'
)
SELECT start_table AS table_name, start_key AS row_key, walk.table_name AS root_table,
       walk.row_key AS root_key,
       CASE WHEN reason NOT LIKE '% FK' THEN reason
            WHEN parent_key IS NULL THEN 'blank reference'
            ELSE 'unknown reference' END AS root_cause,
       depth
FROM walk QUALIFY depth = max(depth) OVER (PARTITION BY start_table, start_key)
