SELECT * FROM dashboard_slices JOIN banded_customers
    ON (coalesce(len(age_groups), 0) = 0 OR list_contains(age_groups, age_group))
    AND (coalesce(len(cities), 0) = 0 OR list_contains(cities, city))
