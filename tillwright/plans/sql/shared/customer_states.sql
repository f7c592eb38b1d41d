-- Every customer's bronze row, without an edit time, and all their usable edits.
SELECT customer_id, city, age, signup_date, edit_id, edited_at,
       edit_type IS DISTINCT FROM 'delete' AS present
FROM typed_customers
LEFT JOIN (SELECT DISTINCT edit_id, edited_at, edit_type FROM customer_edits)
    ON edit_id = if(origin = 'edit', row_id, NULL)
WHERE customer_id IS NOT NULL
  AND (origin = 'sheet' AND fault IS NULL OR origin = 'edit' AND NOT over_limit)
