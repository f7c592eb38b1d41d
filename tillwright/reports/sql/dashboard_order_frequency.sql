SELECT slice_id, ['Inactive', 'Active', 'Repeat'][band + 1] AS segment,
       count(customer_id) AS customers,
       count(customer_id) / nullif(sum(count(customer_id)) OVER (PARTITION BY slice_id), 0) AS share
FROM (SELECT slice_id, unnest(range(3)) AS band FROM dashboard_slices)
LEFT JOIN (SELECT *, least(placed, 2) AS band FROM slice_buyers) USING (slice_id, band)
GROUP BY slice_id, band
