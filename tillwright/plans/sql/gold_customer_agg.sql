WITH per_order AS (
    SELECT customer_id, total_amount,
           (SELECT count(*) FROM silver_payments p WHERE p.order_id = o.order_id) AS payments,
           (SELECT count(*) FROM silver_delivery d WHERE d.order_id = o.order_id) AS deliveries
    FROM silver_orders o
)
SELECT customer_id, first_name, last_name, email, city, signup_date, coalesce(age, 0) AS age,
       coalesce(customer_satisfaction_score, 0) AS customer_satisfaction_score,
       coalesce(loyalty_points, 0) AS loyalty_points,
       count(total_amount) AS total_orders,
       coalesce(sum(total_amount)::DOUBLE / count(total_amount), 0) AS avg_order_amount,
       coalesce(sum(payments), 0)::BIGINT AS total_payments,
       coalesce(sum(deliveries), 0)::BIGINT AS total_deliveries
FROM silver_customers LEFT JOIN per_order USING (customer_id) GROUP BY ALL
