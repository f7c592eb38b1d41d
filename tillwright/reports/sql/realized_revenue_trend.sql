WITH dated AS (
    SELECT date_trunc('month', order_date)::DATE AS month, total_amount,
           CASE WHEN cancellation_flag OR order_status = 'Cancelled' THEN 'cancelled'
                WHEN order_id IN (SELECT order_id FROM silver_payments WHERE refund_flag)
                THEN 'refunded' ELSE 'realized' END AS fate
    FROM silver_orders WHERE order_date IS NOT NULL
), monthly AS (
    SELECT month, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS gross,
           sum(if(fate = 'cancelled', total_amount, 0))::DECIMAL(28, 2) AS cancelled,
           sum(if(fate = 'refunded', total_amount, 0))::DECIMAL(28, 2) AS refunded,
           sum(if(fate = 'realized', total_amount, 0))::DECIMAL(28, 2) AS realized
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
          FROM dated)
    LEFT JOIN dated USING (month) GROUP BY ALL
)
SELECT *,
       (sum(realized) OVER (PARTITION BY year(month) ORDER BY month))::DECIMAL(28, 2)
           AS realized_ytd,
       realized::DOUBLE / nullif(lag(realized, 12) OVER (ORDER BY month), 0) - 1 AS yearly_growth
FROM monthly
