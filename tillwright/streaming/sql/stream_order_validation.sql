SELECT sheet_row, row_key AS order_id, outcome, reason FROM silver_load WHERE table_name = 'orders'
UNION ALL
SELECT row_id, order_id, 'set aside', fault
FROM typed_orders WHERE origin = 'sheet' AND fault IS NOT NULL
