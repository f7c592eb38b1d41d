"""Data quality, profiling, dashboard, sales and customer reports built on the warehouse layers."""
