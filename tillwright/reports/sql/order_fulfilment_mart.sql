WITH paid AS (
    SELECT order_id, count(payment_id) AS payment_count,
           count(*) FILTER (payment_status = 'Success') AS success_count,
           min(paymnt_date) FILTER (payment_status = 'Success') AS paid_date,
           coalesce(bool_or(refund_flag), false) AS refunded,
           cancellation_flag OR order_status IS NOT DISTINCT FROM 'Cancelled' AS cancelled
    FROM silver_orders LEFT JOIN silver_payments USING (order_id) GROUP BY ALL
), shipped AS (
    SELECT order_id, count(delivery_id) AS delivery_count,
           min(deliver_date) FILTER (delivery_status = 'Delivered') AS delivered_date,
           count(*) FILTER (delivery_status = 'Delivered') > 0 AS delivered,
           count(*) FILTER (delivery_status = 'Returned') > 0 AS returned
    FROM silver_orders LEFT JOIN silver_delivery USING (order_id) GROUP BY ALL
)
SELECT order_id, payment_count, success_count, paid_date, delivery_count, delivered_date,
       CASE WHEN cancelled THEN 'cancelled' WHEN returned THEN 'returned'
            WHEN delivered THEN 'delivered' WHEN delivery_count > 0 THEN 'shipped'
            WHEN success_count > 0 THEN 'paid' ELSE 'placed' END AS stage,
       refunded,
       success_count > 1 OR (cancelled AND delivered) OR (delivered AND success_count = 0)
           AS conflict
FROM paid JOIN shipped USING (order_id)
