SELECT table_name, count(row_id) AS sheet_rows,
       count(*) FILTER (fault = 'over limit') AS over_limit_rows,
       count(*) FILTER (fault = 'repeated key') AS repeated_key_rows,
       count(row_id) FILTER (fault IS NULL) AS loaded_rows
FROM sheet_fates GROUP BY ALL
