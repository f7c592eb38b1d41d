SELECT sheet_row, row_key AS payment_id, v['order_id'] AS order_id,
       v['paymnt_date']::DATE AS paymnt_date, v['payment_type'] AS payment_type,
       v['payment_status'] AS payment_status, v['refund_flag']::BOOLEAN AS refund_flag,
       CASE WHEN row_key IS NULL THEN 'NULL payment_id'
            WHEN o.order_id IS NULL THEN 'Invalid order_id FK'
            WHEN paymnt_date < order_date THEN 'paymnt_date < order_date' END AS reason
FROM bronze_rows LEFT JOIN silver_orders o ON v['order_id'] = o.order_id
WHERE table_name = 'payments'
