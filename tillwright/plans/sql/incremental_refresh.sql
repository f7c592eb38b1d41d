WITH edited_customers AS (
    SELECT c.* FROM typed_customers c
    LEFT JOIN (SELECT DISTINCT edit_id, edited_at, edit_type FROM customer_edits)
        ON edit_id = if(origin = 'edit', row_id, NULL)
    WHERE customer_id IS NOT NULL
      AND (origin = 'sheet' AND fault IS NULL OR origin = 'edit' AND NOT over_limit)
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
        AND edit_type IS DISTINCT FROM 'delete' AND coalesce(age, 0) BETWEEN 0 AND 100
), edited_orders AS (
    SELECT o.* FROM orders_upsert o JOIN edited_customers USING (customer_id)
    WHERE total_amount > 0 AND (order_date < signup_date) IS NOT TRUE
), edited_payments AS (
    SELECT p.* FROM judged_payments p JOIN edited_orders USING (order_id)
    WHERE payment_id IS NOT NULL AND (paymnt_date < order_date) IS NOT TRUE
), edited_delivery AS (
    FROM judged_delivery d
    WHERE delivery_id IS NOT NULL AND NOT EXISTS (
        FROM edited_payments p WHERE p.order_id = d.order_id AND deliver_date < paymnt_date)
), per_order AS (
    SELECT customer_id, total_amount,
           (SELECT count(*) FROM edited_payments p WHERE p.order_id = o.order_id) AS payments,
           (SELECT count(*) FROM edited_delivery d WHERE d.order_id = o.order_id) AS deliveries
    FROM edited_orders o
)
SELECT customer_id, first_name, last_name, email, city, signup_date, coalesce(age, 0) AS age,
       coalesce(customer_satisfaction_score, 0) AS customer_satisfaction_score,
       coalesce(loyalty_points, 0) AS loyalty_points,
       count(total_amount) AS total_orders,
       coalesce(sum(total_amount)::DOUBLE / count(total_amount), 0) AS avg_order_amount,
       coalesce(sum(payments), 0)::BIGINT AS total_payments,
       coalesce(sum(deliveries), 0)::BIGINT AS total_deliveries
FROM edited_customers LEFT JOIN per_order USING (customer_id) GROUP BY ALL
