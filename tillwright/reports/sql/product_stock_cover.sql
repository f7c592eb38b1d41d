WITH recent AS (
    SELECT order_id, product_id FROM silver_orders
    WHERE NOT cancellation_flag AND order_status IS DISTINCT FROM 'Cancelled'
    QUALIFY order_date > max(order_date) OVER () - 365
)
SELECT product_id, category, brand, stock, count(order_id) AS recent_orders,
       stock::DOUBLE * 365 / nullif(count(order_id), 0) AS days_of_cover,
       (stock * price::DECIMAL(28, 2))::DECIMAL(28, 2) AS stock_value
FROM silver_products LEFT JOIN recent USING (product_id) GROUP BY 1, 2, 3, 4, price
