-- Every non-null number of both gold tables.
SELECT 'customer_agg' AS table_name, column_name, row_key, value
FROM (
    SELECT customer_id AS row_key, COLUMNS('^(age|.*_score|.*_points|total_.*|avg_.*)$')::DOUBLE
    FROM gold_customer_agg
) UNPIVOT (value FOR column_name IN (* EXCLUDE (row_key)))
UNION ALL
SELECT 'product_agg', column_name, row_key, value
FROM (
    SELECT product_id AS row_key, COLUMNS(* EXCLUDE (product_id, name, category, brand))::DOUBLE
    FROM gold_product_agg
) UNPIVOT (value FOR column_name IN (* EXCLUDE (row_key)))
