SELECT product_id, count(*) AS total_sold, sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
       max(order_date) AS last_order_date
FROM silver_orders JOIN silver_products USING (product_id) GROUP BY ALL
