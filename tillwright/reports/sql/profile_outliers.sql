SELECT table_name, column_name, row_key, value, side FROM fenced_values WHERE side IS NOT NULL
