SELECT table_name, row_id AS sheet_row, row_key, v, b
FROM typed_rows WHERE origin = 'sheet' AND fault IS NULL
