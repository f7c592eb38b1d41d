SELECT table_name, sheet_row, row_key,
       CASE WHEN reason IS NULL THEN 'kept'
            WHEN reason IN ('NULL price', 'NULL stock', 'NULL total_amount') THEN 'dropped'
            ELSE 'rejected' END AS outcome,
       reason
FROM (
    SELECT 'customers', sheet_row, customer_id, reason FROM judged_customers
    UNION ALL SELECT 'products', sheet_row, product_id, reason FROM judged_products
    UNION ALL SELECT 'orders', sheet_row, order_id, reason FROM judged_orders
    UNION ALL SELECT 'payments', sheet_row, payment_id, reason FROM judged_payments
    UNION ALL SELECT 'delivery', sheet_row, delivery_id, reason FROM judged_delivery
) AS verdicts(table_name, sheet_row, row_key, reason)
