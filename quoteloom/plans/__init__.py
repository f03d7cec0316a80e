"""Batch jobs that load each run's responses into the star schema and maintain its tables."""
