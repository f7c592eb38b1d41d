SELECT origin, row_id, over_limit, fault,
       v['order_id'] AS order_id, v['customer_id'] AS customer_id, v['product_id'] AS product_id,
       v['order_date']::DATE AS order_date, v['total_amount']::DECIMAL(18, 2) AS total_amount,
       v['payment_type'] AS payment_type, v['order_status'] AS order_status,
       v['repeat_customer']::BOOLEAN AS repeat_customer,
       v['cancellation_flag']::BOOLEAN AS cancellation_flag
FROM typed_rows WHERE table_name = 'orders'
