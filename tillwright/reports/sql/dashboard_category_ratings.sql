SELECT slice_id, category, count(*) AS products, count(rating) AS rated_products,
       avg(rating) AS avg_rating,
       sum(rating)::DOUBLE / nullif(sum(sum(rating)) OVER (PARTITION BY slice_id), 0)
           AS rating_share
FROM slice_products GROUP BY slice_id, category
