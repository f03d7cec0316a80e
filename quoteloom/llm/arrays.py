"""Prefix scans over arrays, for which Spark has no built-in function."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    lit,
    log2,
    sequence,
    size,
    zip_with,
)

from quoteloom.functions.arrays import bind_once


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers in O(log n) passes."""

    def merge_shifted(acc: Column, level: Column) -> Column:
        offset = F.pow(lit(2), level).cast("int")
        shifted = F.slice(concat(array_repeat(lit(0), offset), acc), 1, size(acc))
        return zip_with(acc, shifted, merge)

    def scan(initial_values: Column) -> Column:
        levels = sequence(lit(0), log2(size(initial_values) + 1).cast("int"))
        return aggregate(levels, initial_values, merge_shifted)

    return bind_once(values, scan)
