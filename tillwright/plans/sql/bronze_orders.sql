SELECT sheet_row, b['order_id'] AS order_id, b['customer_id'] AS customer_id,
       b['product_id'] AS product_id, b['order_date']::DATE AS order_date,
       b['total_amount']::DECIMAL(18, 2) AS total_amount, b['payment_type'] AS payment_type,
       b['order_status'] AS order_status, b['repeat_customer']::BOOLEAN AS repeat_customer,
       b['cancellation_flag']::BOOLEAN AS cancellation_flag
FROM bronze_rows WHERE table_name = 'orders'
