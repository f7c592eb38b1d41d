-- Each cell with its trimmed text, its typed value (as text) and whether it is over its limit.
WITH trimmed AS (
    SELECT *, nullif(regexp_replace(cell,
                  '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '') AS text
    FROM raw_cells JOIN sheet_columns USING (table_name, column_name)
), parsed AS (
    SELECT *,
           CASE WHEN kind NOT IN ('text', 'date') AND regexp_full_match(replace(text, ',', ''),
                         '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?')
                THEN replace(text, ',', '') END AS number,
           CASE WHEN kind = 'date' AND regexp_full_match(text,
                         '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]([01]?\d|2[0-3])(:[0-5]\d){2})?')
                THEN try_strptime(regexp_extract(text, '^[^ T]+'), ['%Y-%m-%d', '%m/%d/%Y'])::DATE
           END AS day
    FROM trimmed
), valued AS (
    SELECT *,
           number IS NOT NULL AND (kind <> 'int' OR number::DOUBLE % 1 = 0) AS readable,
           CASE kind
               WHEN 'text' THEN text
               WHEN 'date' THEN CASE WHEN year(day) BETWEEN 1678 AND 2261 THEN day::VARCHAR END
               WHEN 'flag' THEN coalesce(number::DOUBLE = 1, false)::VARCHAR
               WHEN 'int' THEN CASE WHEN readable THEN TRY_CAST(number::DOUBLE AS INT)::VARCHAR END
               WHEN 'money' THEN TRY_CAST(number AS DECIMAL(18, 2))::VARCHAR
               WHEN 'rating' THEN TRY_CAST(number AS DECIMAL(2, 1))::VARCHAR
               WHEN 'percent' THEN TRY_CAST(number AS DECIMAL(5, 2))::VARCHAR
           END AS value
    FROM parsed
)
SELECT *, CASE WHEN kind = 'text' THEN coalesce(length(text) > width, false)
               ELSE readable AND value IS NULL END AS over_limit
FROM valued
