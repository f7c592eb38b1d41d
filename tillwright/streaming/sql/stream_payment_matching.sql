SELECT o.order_id, order_date, if(payment_id IS NULL, 'unpaid', 'paid') AS status, payment_id,
       (paymnt_date - order_date)::INT AS days_to_pay
FROM silver_orders o
LEFT JOIN (SELECT * FROM silver_payments WHERE payment_status = 'Success') p
    ON p.order_id = o.order_id AND paymnt_date BETWEEN order_date AND order_date + 7
WHERE order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY paymnt_date, payment_id) = 1
