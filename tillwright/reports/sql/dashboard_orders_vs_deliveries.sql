SELECT slice_id, date_trunc('month', day)::DATE AS month, count(*) FILTER (placed) AS total_orders,
       count(*) FILTER (NOT placed) AS total_deliveries
FROM (
    SELECT slice_id, order_date AS day, true AS placed FROM slice_orders
    UNION ALL
    SELECT slice_id, deliver_date, false
    FROM slice_orders JOIN silver_delivery USING (order_id) WHERE delivery_status = 'Delivered'
) WHERE day IS NOT NULL GROUP BY ALL
