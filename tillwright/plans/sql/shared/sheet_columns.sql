-- Every worksheet column with its type, its width if it is limited text, and its position.
SELECT table_name, position, split_part(spec, ' ', 1) AS column_name,
       split_part(spec, ' ', 2) AS kind, TRY_CAST(split_part(spec, ' ', 3) AS INTEGER) AS width
FROM (
    SELECT table_name, unnest(specs) AS spec, generate_subscripts(specs, 1) AS position
    FROM (VALUES
        ('customers', ['customer_id text 10', 'first_name text 50', 'last_name text 50',
                       'email text 100', 'city text 50', 'signup_date date', 'age int',
                       'customer_satisfaction_score int', 'loyalty_points int']),
        ('products', ['product_id text 10', 'name text 150', 'category text 50', 'price money',
                      'stock int', 'rating rating', 'discount_percent percent',
                      'return_rate percent', 'brand text 50']),
        ('orders', ['order_id text 10', 'customer_id text 10', 'product_id text 10',
                    'order_date date', 'total_amount money', 'payment_type text 50',
                    'order_status text 50', 'repeat_customer flag', 'cancellation_flag flag']),
        ('payments', ['payment_id text 10', 'order_id text 10', 'paymnt_date date',
                      'payment_type text 50', 'payment_status text 50', 'refund_flag flag']),
        ('delivery', ['delivery_id text 10', 'order_id text 10', 'deliver_date date',
                      'delivery_partner text 50', 'delivery_status text 50',
                      'customer_feedback text'])
    ) AS sheets(table_name, specs)
)
