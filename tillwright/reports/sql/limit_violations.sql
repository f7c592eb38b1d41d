SELECT table_name, row_id AS sheet_row, column_name,
       if(c.kind = 'text', 'too long', 'overflow') AS kind, text AS cell,
       length(text)::INT AS cell_length
FROM typed_cells c WHERE origin = 'sheet' AND over_limit
