SELECT table_name,
       CASE WHEN count(row_id) = 0 THEN 'empty'
            WHEN count(fault) > 0 THEN 'invalid' ELSE 'valid' END
           AS status,
       count(fault) AS bad_rows, min(row_id) FILTER (fault IS NOT NULL) AS first_bad_row,
       arg_min(fault, row_id) AS first_fault, sum(count(fault)) OVER () = 0 AS published
FROM sheet_fates GROUP BY table_name
