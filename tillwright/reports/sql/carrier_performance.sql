SELECT delivery_partner, year(order_date)::INT AS order_year, count(*) AS deliveries,
       count(*) FILTER (delivery_status = 'Delivered') AS delivered,
       count(*) FILTER (delivery_status = 'Delayed') AS delayed,
       count(*) FILTER (delivery_status = 'Returned') AS returned,
       avg(days) AS avg_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.9) AS p90_days
FROM (
    SELECT *, CASE WHEN delivery_status = 'Delivered' AND deliver_date >= order_date
                   THEN deliver_date - order_date END AS days
    FROM silver_delivery JOIN silver_orders USING (order_id)
) GROUP BY ALL
