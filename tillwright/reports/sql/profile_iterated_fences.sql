WITH RECURSIVE steps AS (
    SELECT table_name, column_name, 0 AS step, list(value) AS kept FROM gold_values GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, step + 1, narrowed
    FROM (
        SELECT *, [v FOR v IN kept IF v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-7
                                            AND q3 + 1.5 * (q3 - q1) + 1e-7] AS narrowed
        FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                     list_aggregate(kept, 'quantile_cont', 0.75) AS q3 FROM steps)
    ) WHERE len(narrowed) < len(kept)
)
SELECT table_name, column_name, step AS rounds, len(kept) AS kept_count,
       max(len(kept)) OVER one_column - len(kept) AS removed_count, list_min(kept) AS kept_min,
       list_max(kept) AS kept_max, list_avg(kept) AS kept_mean
FROM steps WINDOW one_column AS (PARTITION BY table_name, column_name)
QUALIFY step = max(step) OVER one_column
