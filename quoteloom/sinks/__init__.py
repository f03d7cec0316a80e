"""Data sinks: Parquet tables, CSV files and SQL databases."""
