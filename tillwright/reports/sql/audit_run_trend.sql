WITH entries AS (
    SELECT *, min(created_at) OVER (PARTITION BY table_name, reason, row_data) AS first_seen
    FROM audit_history WHERE created_at IS NOT NULL
), grid AS (
    SELECT table_name, reason, unnest((SELECT list(DISTINCT created_at) FROM entries)) AS created_at
    FROM (SELECT DISTINCT table_name, reason FROM entries)
)
SELECT created_at, table_name, reason, count(id) AS audit_rows,
       count(DISTINCT row_data) FILTER (first_seen = created_at) AS new_payloads,
       count(id) - lag(count(id)) OVER (PARTITION BY table_name, reason ORDER BY created_at)
           AS row_change
FROM grid LEFT JOIN entries USING (table_name, reason, created_at) GROUP BY 1, 2, 3
