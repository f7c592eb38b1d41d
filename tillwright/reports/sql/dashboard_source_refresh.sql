SELECT order_id, customer_id, product_id, order_date, year(order_date)::INT AS order_year,
       total_amount, order_status, age_group, city, customer_satisfaction_score,
       name AS product_name, category, brand, rating
FROM silver_orders JOIN banded_customers USING (customer_id)
LEFT JOIN silver_products USING (product_id)
