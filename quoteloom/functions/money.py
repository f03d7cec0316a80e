"""Arithmetic on ``decimal(38,18)`` prices that preserves all 18 decimal places over the type's full range.

Results are rounded half-up; null operands and overflow produce null. The session must
be configured with ``session.configure_session``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    try_add,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

from quoteloom.schemas import PRICE


def price_change(price: Column, base: Column) -> Column:
    """Return the signed change from ``base`` to ``price``."""
    return try_subtract(price, base)


def percent_change(price: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``price``, or null if ``base`` is zero."""
    change = price_change(price, base)
    # Multiplying before dividing preserves two more decimal places. If that overflows,
    # divide the base by 100 instead.
    scaled = try_multiply(change, lit(100))
    return when(scaled.isNotNull(), try_divide(scaled, base)).otherwise(
        try_divide(change, base / 100)
    )


def convert_price(price: Column, rate: Column) -> Column:
    """Multiply ``price`` by a ``decimal(16,2)`` exchange rate.

    The direct product needs 40 digits, so the integer and fractional parts are multiplied separately.
    """
    fractional_part = (price % 1).cast("decimal(18,18)")
    integer_part = (price - fractional_part).cast("decimal(20,0)")
    return try_add(
        (integer_part * rate).try_cast(PRICE), (fractional_part * rate).cast(PRICE)
    )
