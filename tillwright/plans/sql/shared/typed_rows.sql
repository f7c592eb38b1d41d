-- Rows as maps of trimmed values (v) and of values as bronze stores them (b), with their fault.
SELECT *,
       CASE WHEN over_limit THEN 'over limit'
            WHEN row_key IS NOT NULL AND 1 < row_number() OVER (
                     PARTITION BY origin, table_name, row_key, over_limit
                     ORDER BY row_id, record_no)
            THEN 'repeated key' END AS fault
FROM (
    SELECT origin, table_name, row_id, record_no, bool_or(over_limit) AS over_limit,
           any_value(text) FILTER (position = 1) AS row_key,
           map_from_entries(list((column_name, value))) AS v,
           map_from_entries(list((column_name,
                                  if(kind = 'text' AND text IS NOT NULL, cell, value))))
               AS b
    FROM typed_cells GROUP BY ALL
)
