-- The records of every well-formed export as lists of unquoted fields. The header is record 0.
SELECT file_id, sheet_name, record_no,
       [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM (
    SELECT file_id, sheet_name, unnest(lines) AS line,
           generate_subscripts(lines, 1) - 1 AS record_no
    FROM (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM export_files)
)
