-- Every text cell of the worksheets, the edit feeds and the sound exports, one per row.
SELECT 'sheet' AS origin, 'customers' AS table_name, 0 AS record_no, sheet_row AS row_id,
       column_name, cell
FROM sheet_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (sheet_row)))
UNION ALL
SELECT 'sheet', 'products', 0, sheet_row, column_name, cell
FROM sheet_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (sheet_row)))
UNION ALL
SELECT 'sheet', 'orders', 0, sheet_row, column_name, cell
FROM sheet_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (sheet_row)))
UNION ALL
SELECT 'sheet', 'payments', 0, sheet_row, column_name, cell
FROM sheet_payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (sheet_row)))
UNION ALL
SELECT 'sheet', 'delivery', 0, sheet_row, column_name, cell
FROM sheet_delivery UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (sheet_row)))
UNION ALL
SELECT DISTINCT 'edit', 'orders', 0, edit_id, column_name, cell
FROM order_edits
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (edit_id, edited_at, edit_type)))
UNION ALL
SELECT DISTINCT 'edit', 'customers', 0, edit_id, column_name, cell
FROM customer_edits
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (edit_id, edited_at, edit_type)))
UNION ALL
SELECT 'file', body.sheet_name, body.record_no, file_id,
       regexp_extract(lower(unnest(header.fields)), '[a-z_]+'), unnest(body.fields)
FROM export_records body JOIN export_records header USING (file_id)
JOIN export_file_check USING (file_id)
WHERE status = 'ok' AND header.record_no = 0 AND body.record_no > 0
