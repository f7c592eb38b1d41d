SELECT o.* EXCLUDE (origin, row_id, over_limit, fault), edit_id AS last_edit_id
FROM typed_orders o
LEFT JOIN (SELECT DISTINCT edit_id, edited_at, edit_type FROM order_edits)
    ON edit_id = if(origin = 'edit', row_id, NULL)
WHERE order_id IS NOT NULL
  AND (origin = 'sheet' AND fault IS NULL OR origin = 'edit' AND NOT over_limit)
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
    AND edit_type IS DISTINCT FROM 'delete'
