WITH grid AS (
    SELECT *, low + point * spread / 199 AS x, std_dev * pow(n, -0.2) AS h
    FROM (SELECT *, unnest(range(200))::INT AS point FROM histogram_shapes WHERE spread > 0)
), curve AS (
    SELECT table_name, column_name, point, x, n * spread / bins AS scale,
           avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN gold_values USING (table_name, column_name) GROUP BY ALL
)
SELECT table_name, column_name, point, x, if(height < 1e-30, 0, height) AS density,
       density * scale AS scaled_count
FROM curve
