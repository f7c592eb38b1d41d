SELECT slice_id, count(customer_id) AS total_customers,
       coalesce(sum(placed), 0)::BIGINT AS total_orders,
       count(*) FILTER (placed > 0) AS active_customers,
       count(*) FILTER (placed > 1) AS repeat_customers,
       avg_order_amount, avg(score) AS avg_satisfaction, avg_product_rating
FROM dashboard_slices LEFT JOIN slice_buyers USING (slice_id)
LEFT JOIN (
    SELECT slice_id, avg(total_amount) AS avg_order_amount, avg(rating) AS avg_product_rating
    FROM slice_orders GROUP BY ALL
) USING (slice_id) GROUP BY ALL
