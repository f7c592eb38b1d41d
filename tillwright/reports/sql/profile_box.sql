SELECT table_name, column_name, q1, median, q3, lower_fence, upper_fence,
       min(if(side IS NULL, least(value, q1), q1)) AS lower_whisker,
       max(if(side IS NULL, greatest(value, q3), q3)) AS upper_whisker,
       count(*) FILTER (side = 'low') AS low_outliers,
       count(*) FILTER (side = 'high') AS high_outliers
FROM fenced_values GROUP BY ALL
