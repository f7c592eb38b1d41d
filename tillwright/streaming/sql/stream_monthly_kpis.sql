SELECT month, city, sum(orders)::BIGINT AS total_orders, sum(amount)::DECIMAL(28, 2) AS revenue,
       sum(amount)::DOUBLE / sum(orders) AS avg_order_amount, count(*) AS active_customers,
       count(*) FILTER (orders > 1) AS repeat_customers
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month, city, customer_id, count(*) AS orders,
           sum(total_amount) AS amount
    FROM silver_orders JOIN silver_customers USING (customer_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
) GROUP BY ALL
