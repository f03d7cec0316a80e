"""DataFrame-level numeric normalization and unpivoting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, explode, lit, raise_error, when
from pyspark.sql.types import DecimalType, DoubleType, NumericType

from quoteloom.functions import exact


def normalize_decimals(
    rows: DataFrame, columns: Sequence[str] | None = None, scale: int = exact.MAX_SCALE
) -> DataFrame:
    """Cast numeric or string columns to ``decimal(38, scale)``, rounding half-even.

    Defaults to all integer and floating-point columns. Non-numeric strings fail
    the query.
    """
    column_types = {field.name: field.dataType for field in rows.schema}
    if columns is None:
        columns = [
            name
            for name, data_type in column_types.items()
            if isinstance(data_type, NumericType)
            and not isinstance(data_type, DecimalType)
        ]

    def to_decimal(name: str) -> Column:
        if column_types[name] == DoubleType():
            return exact.double_to_decimal(name, scale)
        return _raise_if_invalid(name, exact.text_to_decimal(name, scale))

    return rows.withColumns({name: to_decimal(name) for name in columns})


def normalize_integers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric or string columns to bigint, truncating each value's nearest double toward zero.

    Non-numeric strings fail the query.
    """

    def to_bigint(name: str) -> Column:
        if isinstance(rows.schema[name].dataType, NumericType):
            return exact.double_to_whole(name)
        return _raise_if_invalid(name, exact.text_to_bigint(name))

    return rows.withColumns({name: to_bigint(name) for name in columns})


def _raise_if_invalid(name: str, value: Column) -> Column:
    error = raise_error(concat_ws(" holds a non-number: ", lit(name), name))
    return when(exact.is_malformed_number(name), error).otherwise(value)


def stack_columns(
    rows: DataFrame,
    columns: Sequence[str],
    into: str = "combined",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot several columns into one in a single scan, preserving nulls and duplicates.

    ``field`` holds the name of each value's source column.
    """
    return rows.unpivot(list(keep), list(columns), "field", into)


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for filters on it.

    Use this for expensive expressions, which Catalyst would otherwise inline into the filter and
    evaluate twice.
    """
    return rows.withColumn(name, explode(array(value)))
