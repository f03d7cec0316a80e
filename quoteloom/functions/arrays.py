"""Helpers for expressions that use higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; inside lambdas, Spark would recompute it on each use."""
    return transform(array(value), func)[0]


def total(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
