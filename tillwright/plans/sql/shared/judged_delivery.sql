SELECT d.*,
       CASE WHEN delivery_id IS NULL THEN 'NULL delivery_id'
            WHEN NOT EXISTS (FROM silver_orders o WHERE o.order_id = d.order_id)
            THEN 'Invalid order_id FK'
            WHEN EXISTS (FROM silver_payments p
                         WHERE p.order_id = d.order_id AND deliver_date < paymnt_date)
            THEN 'deliver_date < paymnt_date' END AS reason
FROM (
    SELECT sheet_row, row_key AS delivery_id, v['order_id'] AS order_id,
           v['deliver_date']::DATE AS deliver_date, v['delivery_partner'] AS delivery_partner,
           v['delivery_status'] AS delivery_status, v['customer_feedback'] AS customer_feedback
    FROM bronze_rows WHERE table_name = 'delivery'
) d
