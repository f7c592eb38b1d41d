WITH RECURSIVE traits AS (
    SELECT customer_id, [lower(email)] AS trait
    FROM silver_customers WHERE regexp_full_match(email, '[^@]+@[^@]+')
    UNION ALL
    SELECT customer_id, [lower(first_name), lower(last_name), lower(city), age::VARCHAR]
    FROM silver_customers WHERE first_name || last_name || city || age IS NOT NULL
), ties AS (
    SELECT unnest([customer_id, hub]) AS a, unnest([hub, customer_id]) AS b
    FROM (SELECT customer_id, min(customer_id) OVER (PARTITION BY trait) AS hub FROM traits)
), reached(customer_id, label) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION
    SELECT b, label FROM reached JOIN ties ON a = customer_id WHERE label < b
)
SELECT customer_id, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM reached GROUP BY customer_id
