"""Predicates and guards for doubles, which may be NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

INFINITY = float("inf")


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < INFINITY


def is_positive(value: Column | str) -> Column:
    """Return true for finite values greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < INFINITY)


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def positive_or_null(value: Column | str) -> Column:
    return when(is_positive(value), as_column(value))


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
