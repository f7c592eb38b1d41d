SELECT table_name, column_name, value_count AS n, min_value AS low, std_dev,
       max_value - min_value AS spread,
       if(spread = 0, 1, ceil(greatest(log2(n) + 1, least(2 * sqrt(n),
           spread * pow(n, 1 / 3) / nullif(2 * (q3 - q1), 0)))))::INT AS bins
FROM profile_describe WHERE value_count > 0
