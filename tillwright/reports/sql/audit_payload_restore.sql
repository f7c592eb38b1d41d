WITH members AS (
    SELECT id, key, type, value ->> '$' AS text
    FROM (SELECT id AS entry, row_data FROM audit_history) h,
         LATERAL (SELECT entry AS id, key, type, value
                  FROM json_each(if(json_valid(row_data), row_data, '{}')))
), typed AS (
    SELECT id, map_from_entries(list((key, text)) FILTER (type = 'VARCHAR')) AS texts,
           map_from_entries(list((key, text)) FILTER (type = 'BOOLEAN')) AS flags,
           map_from_entries(list((key, text)) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
               AS numbers,
           map_from_entries(list((key, text)) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d')))
               AS dates
    FROM members WHERE key IS NOT NULL GROUP BY id
)
SELECT id, reason, texts['order_id'] AS order_id, texts['customer_id'] AS customer_id,
       texts['product_id'] AS product_id, TRY_CAST(dates['order_date'] AS DATE) AS order_date,
       TRY_CAST(numbers['total_amount'] AS DECIMAL(18, 2)) AS total_amount,
       texts['payment_type'] AS payment_type, texts['order_status'] AS order_status,
       flags['repeat_customer']::BOOLEAN AS repeat_customer,
       flags['cancellation_flag']::BOOLEAN AS cancellation_flag,
       TRY_CAST(dates['signup_date'] AS DATE) AS signup_date
FROM audit_history LEFT JOIN typed USING (id) WHERE table_name = 'orders'
