WITH keyed AS (
    SELECT *, json_extract(if(json_valid(row_data), row_data, '{}'), '$.' || column_name) AS member,
           if(json_type(member) = 'VARCHAR', member ->> '$', NULL) AS row_key
    FROM audit_history JOIN sheet_columns USING (table_name) WHERE position = 1
)
SELECT table_name, row_key, count(*) AS audit_rows, count(DISTINCT created_at) AS runs,
       max(created_at) AS last_rejected_at, arg_max(keyed.reason, id) AS last_reason,
       CASE WHEN outcome = 'kept' THEN 'clean' WHEN outcome IS NULL THEN 'absent' ELSE 'failing' END
           AS status
FROM keyed LEFT JOIN silver_load USING (table_name, row_key) WHERE row_key IS NOT NULL GROUP BY ALL
