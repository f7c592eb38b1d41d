SELECT customer_id, (max(latest) OVER () - latest)::INT AS recency_days, frequency, monetary,
       (1 + 5 * (rank() OVER (ORDER BY latest) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, max(order_date) AS latest, count(*) AS frequency,
           sum(total_amount)::DECIMAL(28, 2) AS monetary
    FROM silver_orders WHERE order_date IS NOT NULL GROUP BY ALL
)
