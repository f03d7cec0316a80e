"""Data quality checks for feeds, runs, quotes and asset attributes."""
