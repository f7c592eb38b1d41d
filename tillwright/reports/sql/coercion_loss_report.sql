WITH fates AS (
    SELECT table_name, column_name, text, count(*) AS cells,
           CASE WHEN text IS NULL THEN 'blank' WHEN over_limit THEN 'overflow'
                WHEN if(kind = 'flag', number::DOUBLE IN (0, 1), value IS NOT NULL) THEN 'read'
                ELSE 'lost' END AS fate
    FROM typed_cells WHERE origin = 'sheet' GROUP BY ALL
)
SELECT table_name, column_name, sum(if(fate = 'blank', cells, 0))::BIGINT AS blank_cells,
       sum(if(fate = 'overflow', cells, 0))::BIGINT AS overflow_cells,
       sum(if(fate = 'lost', cells, 0))::BIGINT AS lost_cells,
       sum(if(fate = 'read', cells, 0))::BIGINT AS read_cells,
       first(text ORDER BY cells DESC, text) FILTER (fate = 'lost') AS commonest_lost
FROM sheet_columns LEFT JOIN fates USING (table_name, column_name)
WHERE kind <> 'text' GROUP BY ALL
