SELECT sheet_row, b['customer_id'] AS customer_id, b['first_name'] AS first_name,
       b['last_name'] AS last_name, b['email'] AS email, b['city'] AS city,
       b['signup_date']::DATE AS signup_date, b['age']::INT AS age,
       b['customer_satisfaction_score']::INT AS customer_satisfaction_score,
       b['loyalty_points']::INT AS loyalty_points
FROM bronze_rows WHERE table_name = 'customers'
