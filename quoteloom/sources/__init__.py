"""Data sources: input tables, stored responses and the live feeds."""
