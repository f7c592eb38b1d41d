SELECT sheet_row, b['delivery_id'] AS delivery_id, b['order_id'] AS order_id,
       b['deliver_date']::DATE AS deliver_date, b['delivery_partner'] AS delivery_partner,
       b['delivery_status'] AS delivery_status, b['customer_feedback'] AS customer_feedback
FROM bronze_rows WHERE table_name = 'delivery'
