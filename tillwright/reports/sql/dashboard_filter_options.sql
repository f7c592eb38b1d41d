WITH offered(filter_name, value) AS (
    SELECT 'age_group', age_group FROM banded_customers
    UNION SELECT 'city', city FROM banded_customers
    UNION SELECT 'brand', brand FROM silver_products
    UNION SELECT 'year', year(order_date)::VARCHAR FROM silver_orders
), sold AS (
    SELECT unnest(['age_group', 'city', 'brand', 'year']) AS filter_name,
           unnest([age_group, city, brand, order_year::VARCHAR]) AS value, total_amount
    FROM dashboard_source_refresh
)
SELECT filter_name, value, count(total_amount) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM offered LEFT JOIN sold USING (filter_name, value) WHERE value IS NOT NULL GROUP BY ALL
