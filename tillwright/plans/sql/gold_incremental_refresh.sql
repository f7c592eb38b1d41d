WITH sales AS (
    SELECT product_id, count(*) AS sold, sum(total_amount) AS revenue
    FROM orders_upsert JOIN silver_customers USING (customer_id)
    WHERE total_amount > 0 AND coalesce(order_date >= signup_date, true) GROUP BY ALL
)
SELECT product_id, coalesce(sold, 0) AS total_sold,
       coalesce(revenue, 0)::DECIMAL(28, 2) AS total_revenue,
       coalesce(sold, 0) - old.total_sold AS sold_change,
       (coalesce(revenue, 0) - old.total_revenue)::DECIMAL(28, 2) AS revenue_change
FROM gold_product_agg old LEFT JOIN sales USING (product_id)
