"""Tillwright turns a shop's raw worksheets into typed, clean and aggregated tables on Spark."""

__version__ = "0.1.0"
