WITH per_product AS (
    SELECT slice_id, 'product' AS level, p.brand, product_id, count(order_id) AS total_sold,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
           price::DECIMAL(28, 2) AS list_price
    FROM slice_products p LEFT JOIN slice_orders USING (slice_id, product_id) GROUP BY ALL
)
SELECT * FROM per_product
UNION ALL
SELECT slice_id, 'brand', brand, NULL, sum(total_sold)::BIGINT, sum(revenue)::DECIMAL(28, 2),
       sum(list_price)::DECIMAL(28, 2)
FROM per_product GROUP BY slice_id, brand
