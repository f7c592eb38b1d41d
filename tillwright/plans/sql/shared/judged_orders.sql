SELECT row_id AS sheet_row, o.* EXCLUDE (origin, row_id, over_limit, fault),
       CASE WHEN order_id IS NULL THEN 'NULL order_id'
            WHEN c.customer_id IS NULL THEN 'Invalid customer_id FK'
            WHEN total_amount <= 0 THEN 'Invalid total_amount'
            WHEN total_amount IS NULL THEN 'NULL total_amount'
            WHEN order_date < signup_date THEN 'order_date < signup_date' END AS reason
FROM typed_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
WHERE origin = 'sheet' AND fault IS NULL
