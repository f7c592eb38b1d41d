SELECT o.product_id,
       CASE WHEN o.product_id IS NULL THEN 'blank reference'
            ELSE coalesce(reason, 'unknown reference') END AS cause,
       count(*) AS order_count, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM silver_orders o LEFT JOIN judged_products p ON o.product_id = p.product_id
WHERE p.product_id IS NULL OR reason IS NOT NULL GROUP BY ALL
