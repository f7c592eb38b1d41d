SELECT all_mask, age_group, city, order_year, brand, sum(placed)::BIGINT AS total_orders,
       sum(amount)::DECIMAL(28, 2) AS revenue,
       sum(amount)::DOUBLE / sum(placed) AS avg_order_amount,
       count(*) AS active_customers, count(*) FILTER (placed > 1) AS repeat_customers
FROM (
    SELECT grouping(age_group, city, order_year, brand)::INT AS all_mask,
           age_group, city, order_year, brand, count(*) AS placed, sum(total_amount) AS amount
    FROM dashboard_source_refresh GROUP BY customer_id, CUBE (age_group, city, order_year, brand)
) GROUP BY ALL
