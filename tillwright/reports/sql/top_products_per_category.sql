SELECT order_year, category,
       (row_number() OVER (PARTITION BY order_year, category
                           ORDER BY revenue DESC, product_id))::INT
           AS place,
       product_id, name, total_sold, revenue,
       revenue::DOUBLE / sum(revenue) OVER (PARTITION BY order_year, category) AS revenue_share
FROM (
    SELECT year(order_date)::INT AS order_year, category, product_id, name, count(*) AS total_sold,
           sum(total_amount)::DECIMAL(28, 2) AS revenue
    FROM silver_orders JOIN silver_products USING (product_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
) QUALIFY place <= 10
