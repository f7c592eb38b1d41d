SELECT slice_id, date_trunc('month', signup_date)::DATE AS month, count(*) AS new_customers
FROM slice_customers
WHERE signup_date IS NOT NULL
  AND (coalesce(len(years), 0) = 0 OR list_contains(years, year(signup_date)))
GROUP BY ALL
