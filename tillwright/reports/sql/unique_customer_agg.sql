SELECT group_id, group_size AS accounts, min(signup_date) AS first_signup_date,
       count(order_id) AS total_orders, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
       total_orders > 1 AND total_orders = count(DISTINCT customer_id) FILTER (order_id IS NOT NULL)
           AS is_hidden_repeat
FROM duplicate_customer_groups JOIN silver_customers USING (customer_id)
LEFT JOIN silver_orders USING (customer_id) GROUP BY 1, 2
