WITH rules AS (
    SELECT table_name, unnest(reasons) AS reason, generate_subscripts(reasons, 1)::INT AS rule_no
    FROM (VALUES
        ('customers', ['NULL customer_id', 'Invalid age']),
        ('products', ['NULL product_id', 'Invalid price', 'Invalid stock']),
        ('orders', ['NULL order_id', 'Invalid customer_id FK', 'Invalid total_amount',
                    'order_date < signup_date']),
        ('payments', ['NULL payment_id', 'Invalid order_id FK', 'paymnt_date < order_date']),
        ('delivery', ['NULL delivery_id', 'Invalid order_id FK', 'deliver_date < paymnt_date'])
    ) AS lists(table_name, reasons)
)
SELECT table_name, reason, rule_no, coalesce(caught, 0) AS rejected_rows,
       coalesce(entries, 0) AS audit_rows, coalesce(caught, 0) / total AS share
FROM rules
LEFT JOIN (SELECT table_name, reason, count(*) AS caught FROM silver_load GROUP BY ALL)
    USING (table_name, reason)
LEFT JOIN (SELECT table_name, reason, count(*) AS entries FROM audit_entries GROUP BY ALL)
    USING (table_name, reason)
LEFT JOIN (SELECT table_name, count(*) AS total FROM silver_load GROUP BY ALL) USING (table_name)
