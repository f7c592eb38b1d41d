SELECT sheet_row, b['payment_id'] AS payment_id, b['order_id'] AS order_id,
       b['paymnt_date']::DATE AS paymnt_date, b['payment_type'] AS payment_type,
       b['payment_status'] AS payment_status, b['refund_flag']::BOOLEAN AS refund_flag
FROM bronze_rows WHERE table_name = 'payments'
