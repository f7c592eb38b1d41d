SELECT layer, table_name, row_count, money_total,
       count(column_name) FILTER (value IS NULL) AS null_cells,
       coalesce(sum(length(value)) FILTER (is_text), 0)::BIGINT AS text_length,
       count(*) FILTER (is_text AND regexp_matches(value, '[\r\n]')) AS multiline_cells
FROM full_refresh LEFT JOIN stored_cells USING (layer, table_name)
WHERE layer <> 'csv' GROUP BY ALL
