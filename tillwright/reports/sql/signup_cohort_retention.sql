WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM silver_customers WHERE signup_date IS NOT NULL
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
              AS value_per_customer
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           cohort_size, count(DISTINCT customer_id) AS active_customers,
           active_customers / cohort_size AS retention, sum(total_amount)::DECIMAL(28, 2) AS revenue
    FROM members JOIN silver_orders USING (customer_id)
    WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
)
