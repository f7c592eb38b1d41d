SELECT table_name, row_key, count(*) AS row_count, count(DISTINCT cells) AS versions,
       min(row_id) AS first_sheet_row, max(row_id) AS last_sheet_row
FROM (
    SELECT table_name, row_id, any_value(text) FILTER (position = 1) AS row_key,
           list(text ORDER BY position) AS cells
    FROM typed_cells WHERE origin = 'sheet' GROUP BY ALL
) GROUP BY table_name, row_key HAVING count(*) > 1 OR row_key IS NULL
