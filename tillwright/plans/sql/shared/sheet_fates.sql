-- Every worksheet row with its fault; an empty worksheet gives one row of nulls.
SELECT table_name, row_id, fault
FROM (SELECT DISTINCT table_name FROM sheet_columns)
LEFT JOIN (SELECT * FROM typed_rows WHERE origin = 'sheet') USING (table_name)
