WITH binned AS (
    SELECT table_name, column_name, value,
           if(spread = 0, 0, least(floor((value - low) * bins / spread), bins - 1))::INT AS bin
    FROM gold_values JOIN histogram_shapes USING (table_name, column_name)
)
SELECT table_name, column_name, bin, low + bin * spread / bins AS lower_edge,
       low + (bin + 1) * spread / bins AS upper_edge, count(value) AS value_count
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM histogram_shapes)
LEFT JOIN binned USING (table_name, column_name, bin) GROUP BY ALL
