WITH new_customers AS (
    SELECT customer_id, signup_date, if(age NOT BETWEEN 0 AND 100, 'Invalid age', NULL) AS reason
    FROM customer_states
    QUALIFY present AND 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC)
), new_orders AS (
    SELECT order_id, order_date,
           CASE WHEN c.customer_id IS NULL OR c.reason IS NOT NULL THEN 'Invalid customer_id FK'
                WHEN total_amount <= 0 THEN 'Invalid total_amount'
                WHEN total_amount IS NULL THEN 'NULL total_amount'
                WHEN order_date < signup_date THEN 'order_date < signup_date' END AS reason
    FROM judged_orders o LEFT JOIN new_customers c ON o.customer_id = c.customer_id
), new_payments AS (
    SELECT payment_id, p.order_id, paymnt_date,
           CASE WHEN o.order_id IS NULL OR o.reason IS NOT NULL THEN 'Invalid order_id FK'
                WHEN paymnt_date < order_date THEN 'paymnt_date < order_date' END AS reason
    FROM judged_payments p LEFT JOIN new_orders o ON p.order_id = o.order_id
    WHERE payment_id IS NOT NULL
), verdicts(table_name, row_key, reason) AS (
    SELECT 'customers', customer_id, reason FROM new_customers
    UNION ALL SELECT 'orders', order_id, reason FROM new_orders
    UNION ALL SELECT 'payments', payment_id, reason FROM new_payments
    UNION ALL
    SELECT 'delivery', delivery_id,
           CASE WHEN o.order_id IS NULL OR o.reason IS NOT NULL THEN 'Invalid order_id FK'
                WHEN EXISTS (FROM new_payments p WHERE p.order_id = d.order_id
                             AND p.reason IS NULL AND deliver_date < paymnt_date)
                THEN 'deliver_date < paymnt_date' END
    FROM judged_delivery d LEFT JOIN new_orders o ON d.order_id = o.order_id
), both_sides AS (
    SELECT table_name, row_key, if(old.row_key IS NULL, 'absent', old.reason) AS was,
           if(new.row_key IS NULL, 'absent', new.reason) AS now
    FROM silver_load old FULL JOIN verdicts new USING (table_name, row_key)
    WHERE row_key IS NOT NULL AND table_name <> 'products'
)
SELECT table_name, row_key, if(now IS NULL, 'released', 'withdrawn') AS change,
       coalesce(was, now) AS reason
FROM both_sides WHERE (was IS NULL) <> (now IS NULL)
