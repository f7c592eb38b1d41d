"""Column expressions for parsing cells, CSV text and JSON fields, and computing shared metrics."""
