WITH shapes AS (
    SELECT file_id, count(*) - 1 AS records, count(DISTINCT len(fields)) AS widths,
           any_value([lower(regexp_replace(name,
                          '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
                      FOR name IN fields]) FILTER (record_no = 0) AS names
    FROM export_records GROUP BY ALL
), expected AS (
    SELECT table_name AS sheet_name, list(column_name) AS allowed,
           list(column_name) FILTER (position = 1 OR kind <> 'text') AS required
    FROM sheet_columns GROUP BY ALL
)
SELECT file_id, sheet_name,
       CASE WHEN allowed IS NULL THEN 'unknown sheet'
            WHEN widths > 1 OR NOT regexp_full_match(',' || content,
                     '((,|\r?\n)("([^"]|"")*"|[^",\r\n]*))*') THEN 'malformed'
            WHEN coalesce(records, 0) = 0 THEN 'empty'
            WHEN list_unique(names) = len(names) AND list_has_all(allowed, names)
                 AND list_has_all(names, required) THEN 'ok'
            ELSE 'bad header' END AS status,
       CASE WHEN status NOT IN ('unknown sheet', 'malformed') THEN coalesce(records, 0) END
           AS record_count
FROM export_files LEFT JOIN shapes USING (file_id) LEFT JOIN expected USING (sheet_name)
