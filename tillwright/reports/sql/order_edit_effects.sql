WITH old AS (
    SELECT * EXCLUDE (sheet_row, reason) FROM judged_orders WHERE order_id IS NOT NULL
), new AS (
    SELECT * EXCLUDE (last_edit_id) FROM orders_upsert
), effects(order_id, change, column_name, old_value, new_value) AS (
    SELECT order_id, 'update', name, a.value, b.value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM old)
         UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (order_id))) a
    JOIN (FROM (SELECT COLUMNS(*)::VARCHAR FROM new)
          UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (order_id)))) b USING (order_id, name)
    WHERE a.value IS DISTINCT FROM b.value
    UNION ALL SELECT order_id, 'insert', NULL, NULL, NULL FROM new ANTI JOIN old USING (order_id)
    UNION ALL SELECT order_id, 'delete', NULL, NULL, NULL FROM old ANTI JOIN new USING (order_id)
), deciding AS (
    SELECT o.order_id, last(edit_id ORDER BY edited_at, edit_id) AS edit_id
    FROM typed_orders o JOIN order_edits ON row_id = edit_id
    WHERE origin = 'edit' AND NOT over_limit GROUP BY ALL
)
SELECT * FROM deciding JOIN effects USING (order_id)
