SELECT slice_id, o.*
FROM slice_customers JOIN dashboard_source_refresh o USING (customer_id)
WHERE (coalesce(len(years), 0) = 0 OR list_contains(years, order_year))
  AND (coalesce(len(brands), 0) = 0 OR list_contains(brands, brand))
