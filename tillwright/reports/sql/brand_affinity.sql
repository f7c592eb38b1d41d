WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY brand) AS buyers
    FROM (SELECT DISTINCT customer_id, brand FROM dashboard_source_refresh WHERE brand IS NOT NULL)
)
SELECT a.brand AS brand_a, b.brand AS brand_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) AS shared_buyers,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.brand < b.brand
GROUP BY 1, 2, 3, 4
