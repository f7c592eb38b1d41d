WITH labelled(table_name, column_name, value) AS (
    SELECT 'customers', 'city', city FROM silver_customers
    UNION ALL SELECT 'products', 'category', category FROM silver_products
    UNION ALL SELECT 'products', 'brand', brand FROM silver_products
    UNION ALL SELECT 'orders', 'payment_type', payment_type FROM silver_orders
    UNION ALL SELECT 'orders', 'order_status', order_status FROM silver_orders
    UNION ALL SELECT 'payments', 'payment_type', payment_type FROM silver_payments
    UNION ALL SELECT 'payments', 'payment_status', payment_status FROM silver_payments
    UNION ALL SELECT 'delivery', 'delivery_partner', delivery_partner FROM silver_delivery
    UNION ALL SELECT 'delivery', 'delivery_status', delivery_status FROM silver_delivery
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY table_name, column_name) AS share,
       first(value) OVER (PARTITION BY table_name, column_name, lower(value)
                          ORDER BY row_count DESC, value) AS usual_spelling
FROM (SELECT *, count(*) AS row_count FROM labelled GROUP BY ALL)
