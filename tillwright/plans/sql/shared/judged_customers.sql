SELECT row_id AS sheet_row, * EXCLUDE (origin, row_id, over_limit, fault),
       CASE WHEN customer_id IS NULL THEN 'NULL customer_id'
            WHEN age NOT BETWEEN 0 AND 100 THEN 'Invalid age' END AS reason
FROM typed_customers WHERE origin = 'sheet' AND fault IS NULL
