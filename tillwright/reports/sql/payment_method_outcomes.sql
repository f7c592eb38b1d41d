SELECT payment_type, count(*) AS attempts,
       count(*) FILTER (payment_status = 'Success') AS successes,
       count(*) FILTER (payment_status = 'Failed') AS failures,
       count(*) FILTER (refund_flag) AS refunds,
       count(*) FILTER (payment_status = 'Failed' AND paid_later) AS recovered_failures,
       successes / attempts AS success_rate
FROM (
    SELECT *, EXISTS (FROM silver_payments s WHERE s.order_id = p.order_id
                      AND s.payment_status = 'Success'
                      AND s.paymnt_date >= p.paymnt_date) AS paid_later
    FROM silver_payments p
) GROUP BY payment_type
