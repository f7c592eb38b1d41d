SELECT order_id, customer_id, order_date, row_number() OVER in_time AS order_no,
       (order_date - lag(order_date) OVER in_time)::INT AS days_since_previous,
       (sum(total_amount) OVER in_time)::DECIMAL(28, 2) AS running_spend,
       repeat_customer = (order_no > 1) AS flag_agrees
FROM silver_orders WHERE order_date IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, order_id)
