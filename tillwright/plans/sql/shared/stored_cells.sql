-- Every cell of the thirteen stored tables as text, but for the audit's id, payload and time.
WITH cells(layer, table_name, cell) AS (
    SELECT 'gold', 'customer_agg', to_json(t) FROM gold_customer_agg t
    UNION ALL SELECT 'gold', 'product_agg', to_json(t) FROM gold_product_agg t
    UNION ALL SELECT 'audit', 'rejected_rows',
                     json_object('table_name', table_name, 'reason', reason)
              FROM audit_entries
)
SELECT layer, table_name, column_name, cell ->> column_name AS value,
       column_name IN (SELECT column_name FROM sheet_columns WHERE kind = 'text')
           OR layer = 'audit' AS is_text
FROM (SELECT *, unnest(json_keys(cell)) AS column_name FROM cells)
UNION ALL
SELECT 'bronze', table_name, column_name, b[column_name], kind = 'text'
FROM bronze_rows JOIN sheet_columns USING (table_name)
UNION ALL
SELECT 'silver', table_name, column_name, v[column_name], kind = 'text'
FROM bronze_rows JOIN silver_load USING (table_name, sheet_row)
JOIN sheet_columns USING (table_name)
WHERE outcome = 'kept'
