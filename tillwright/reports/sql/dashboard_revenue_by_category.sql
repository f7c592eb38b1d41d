SELECT slice_id,
       CASE grouping(o.category, product_name) WHEN 0 THEN 'product' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
       o.category, product_name, count(*) AS order_count,
       sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM slice_orders o JOIN silver_products USING (product_id)
GROUP BY slice_id, ROLLUP (o.category, product_name)
