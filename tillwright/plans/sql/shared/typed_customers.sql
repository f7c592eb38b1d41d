SELECT origin, row_id, over_limit, fault,
       v['customer_id'] AS customer_id, v['first_name'] AS first_name, v['last_name'] AS last_name,
       v['email'] AS email, v['city'] AS city, v['signup_date']::DATE AS signup_date,
       v['age']::INT AS age, v['customer_satisfaction_score']::INT AS customer_satisfaction_score,
       v['loyalty_points']::INT AS loyalty_points
FROM typed_rows WHERE table_name = 'customers'
