"""Sources and sinks: Parquet inputs, CSV folders, databases, the warehouse and synthetic data."""
