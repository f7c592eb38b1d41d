SELECT table_name, column_name, row_key, value, q1, median, q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN value < lower_fence - 1e-7 THEN 'low'
            WHEN value > upper_fence + 1e-7 THEN 'high' END
           AS side
FROM gold_values JOIN profile_describe USING (table_name, column_name)
