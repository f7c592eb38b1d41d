SELECT product_id, total_revenue, row_number() OVER ranking AS place,
       (sum(total_revenue) OVER ranking)::DECIMAL(28, 2) AS cumulative_revenue,
       CASE WHEN total_sold = 0 THEN 'C'
            WHEN cumulative_revenue - total_revenue < 0.8 * sum(total_revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - total_revenue < 0.95 * sum(total_revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM gold_product_agg WINDOW ranking AS (ORDER BY total_revenue DESC, product_id)
