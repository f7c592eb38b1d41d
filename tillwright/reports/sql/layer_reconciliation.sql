SELECT table_name, sheet_rows, over_limit_rows + repeated_key_rows AS set_aside_rows,
       loaded_rows AS bronze_rows, count(*) FILTER (outcome = 'rejected') AS rejected_rows,
       count(*) FILTER (outcome = 'dropped') AS dropped_rows,
       count(*) FILTER (outcome = 'kept') AS silver_rows,
       silver_rows / nullif(sheet_rows, 0) AS survival_rate
FROM bronze_load LEFT JOIN silver_load USING (table_name) GROUP BY 1, 2, 3, 4
