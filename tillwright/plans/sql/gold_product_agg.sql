SELECT p.*, count(order_id) AS total_sold,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue
FROM silver_products p LEFT JOIN silver_orders USING (product_id) GROUP BY ALL
