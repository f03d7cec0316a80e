"""Structured Streaming jobs.

Rows can arrive days late and must not be dropped, so watermarks cannot be used to evict entries
from a state store. The jobs keep their state in tables instead, mostly partitioned by day, and
each micro-batch reads only the state it affects.
"""
