SELECT 'customer_agg' AS table_name, count(*) AS row_count,
       count(*) FILTER (total_orders = 0) AS idle_rows,
       (SELECT count(*) FROM silver_orders) AS order_count,
       (SELECT count(*) FROM silver_payments) AS payment_count,
       (SELECT count(*) FROM silver_delivery) AS delivery_count, NULL::DECIMAL(28, 2) AS revenue
FROM gold_customer_agg
UNION ALL
SELECT 'product_agg', count(*), count(*) FILTER (total_sold = 0),
       coalesce(sum(total_sold), 0)::BIGINT, NULL, NULL,
       coalesce(sum(total_revenue), 0)::DECIMAL(28, 2)
FROM gold_product_agg
