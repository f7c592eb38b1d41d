SELECT slice_id, p.*
FROM dashboard_slices JOIN silver_products p
    ON coalesce(len(brands), 0) = 0 OR list_contains(brands, brand)
