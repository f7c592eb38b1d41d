SELECT slice_id, customer_id, c.customer_satisfaction_score AS score, count(order_id) AS placed
FROM slice_customers c LEFT JOIN slice_orders USING (slice_id, customer_id) GROUP BY ALL
