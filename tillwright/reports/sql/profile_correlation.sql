WITH measured AS (
    SELECT table_name, a.column_name AS column_a, b.column_name AS column_b, count(*) AS pairs,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM gold_values a JOIN gold_values b USING (table_name, row_key) GROUP BY ALL
)
SELECT table_name, column_a, column_b, coalesce(pairs, 0) AS pair_count, correlation
FROM gold_columns a(table_name, column_a)
JOIN gold_columns b(table_name, column_b) USING (table_name)
LEFT JOIN measured USING (table_name, column_a, column_b)
