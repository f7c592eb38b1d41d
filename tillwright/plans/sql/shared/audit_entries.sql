-- Today's audit entries, without the JSON payload, whose spelling differs between engines.
SELECT table_name, sheet_row, reason,
       CASE reason WHEN 'order_date < signup_date' THEN signup_date
                   WHEN 'paymnt_date < order_date' THEN order_date
                   ELSE paymnt_date END AS parent_date
FROM silver_load JOIN bronze_rows USING (table_name, sheet_row)
LEFT JOIN silver_customers c ON c.customer_id = v['customer_id']
LEFT JOIN silver_orders o ON o.order_id = v['order_id']
LEFT JOIN silver_payments p
    ON p.order_id = if(reason = 'deliver_date < paymnt_date', v['order_id'], NULL)
    AND v['deliver_date']::DATE < paymnt_date
WHERE outcome = 'rejected'
