WITH records AS (
    SELECT row_id AS file_id, count(*) FILTER (NOT over_limit) AS landed,
           count(*) FILTER (over_limit) AS held
    FROM typed_rows WHERE origin = 'file' GROUP BY ALL
)
SELECT exported_at::DATE AS export_day, sheet_name, count(*) FILTER (status = 'ok') AS ok_files,
       count(*) FILTER (status = 'empty') AS empty_files,
       count(*) FILTER (status NOT IN ('ok', 'empty')) AS refused_files,
       coalesce(sum(landed), 0)::BIGINT AS landed_rows,
       coalesce(sum(held), 0)::BIGINT AS over_limit_rows
FROM export_files JOIN export_file_check USING (file_id, sheet_name)
LEFT JOIN records USING (file_id) GROUP BY ALL
