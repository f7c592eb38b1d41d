SELECT table_name, column_name, count(value) AS value_count, avg(value) AS mean,
       stddev_samp(value) AS std_dev, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM gold_columns LEFT JOIN gold_values USING (table_name, column_name) GROUP BY ALL
