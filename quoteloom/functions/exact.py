"""Convert double or string columns, given by name, to exact decimals and integers.

Missing, non-finite and overflowing values become null. These expressions are applied to many
columns at once, so they are built as SQL strings, which are passed to Spark in a single call.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

BIGINT_LIMIT = 2.0**63
MAX_SCALE = 18

# Optional sign, digits with an optional decimal point, optional exponent; surrounding spaces are allowed.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_to_whole(name: str) -> Column:
    """Convert a double to a bigint, truncating toward zero."""
    return expr(_truncate_sql(f"double({quote_identifier(name)})"))


def double_to_decimal(name: str, scale: int = MAX_SCALE) -> Column:
    """Convert a double to its shortest round-trip decimal, rounded half-even to ``scale`` places.

    A double has at most 17 significant digits, so only small values need rounding. At 1e16 and
    above, a plain cast emits extra digits before Java 19; in that range the result is the integer
    with the most trailing zeros that round-trips to the same double.
    """
    value = quote_identifier(name)
    target_type = _decimal_type(scale)
    high_bits = f"cast(bigint(({value} - {value} % 1024) / 1024) AS decimal(19)) * 1024"
    return expr(f"""CASE
            WHEN abs({value}) < 1e{16 - scale}
                THEN cast(bround(cast({value} AS decimal(38, {scale + 20})), {scale}) AS {target_type})
            WHEN abs({value}) < 1e16 OR abs({value}) >= 1e20 THEN try_cast({value} AS {target_type})
            WHEN {value} IS NOT NULL THEN cast(get(filter(
                transform(
                    array(100000, 10000, 1000, 100, 10, 1),
                    _step -> bround(({high_bits} + bigint({value} % 1024)) / _step) * _step),
                _whole -> double(_whole) = {value}), 0) AS {target_type})
        END""")


def is_malformed_number(name: str) -> Column:
    """Return true for strings that are neither numeric nor missing (null or ``NaN``)."""
    text = _cast_string_sql(name)
    return expr(f"coalesce({text} != 'NaN' AND NOT {_is_number_sql(text)}, false)")


def text_to_double(name: str) -> Column:
    """Parse a string as the nearest double; non-numeric strings become null."""
    return expr(_cast_double_sql(_cast_string_sql(name)))


def text_to_bigint(name: str) -> Column:
    """Parse a string as the nearest double, then truncate it toward zero to a bigint."""
    return expr(_truncate_sql(_cast_double_sql(_cast_string_sql(name))))


def text_to_decimal(name: str, scale: int = MAX_SCALE) -> Column:
    """Parse a numeric string of any precision as a decimal, rounding half-even exactly once.

    Spark's cast rounds half-up. The two modes differ only when the last significant digit is a 5 just
    beyond ``scale`` and follows an even digit, so in that case the 5 is dropped before casting.
    """
    text = _cast_string_sql(name)
    digits = f"regexp_replace({text}, '[eE].*|[^0-9]', '')"
    significant_digits = f"trim(TRAILING '0' FROM {digits})"
    effective_scale = f"""length(regexp_extract({text}, '[.]([0-9]*)'))
        - (length({digits}) - length({significant_digits}))
        - zeroifnull(try_cast(regexp_extract({text}, '[eE]([+-]?[0-9]+)') AS double))"""
    truncated = f"""regexp_extract({text}, '^ *(-?)')
        || regexp_replace({significant_digits}, '5$', '0e-{scale + 1}')"""
    return expr(f"""CASE
            WHEN {significant_digits} RLIKE '(^|[02468])5$' AND {effective_scale} = {scale + 1}
                AND {_is_number_sql(text)} THEN try_cast({truncated} AS {_decimal_type(scale)})
            ELSE {_round_half_up_sql(text, scale)}
        END""")


def round_money(name: str, scale: int = 2) -> Column:
    """Round a number or numeric string half-up (ties away from zero); invalid values become null."""
    return expr(_round_half_up_sql(_cast_string_sql(name), scale))


def _decimal_type(scale: int) -> str:
    if not 0 <= scale <= MAX_SCALE:
        raise ValueError(f"scale must lie between 0 and {MAX_SCALE}, not {scale}")
    return f"decimal(38, {scale})"


def _cast_string_sql(name: str) -> str:
    return f"string({quote_identifier(name)})"


def _is_number_sql(text: str) -> str:
    return f"{text} RLIKE r'{NUMBER_PATTERN}'"


def _cast_double_sql(text: str) -> str:
    return f"if({_is_number_sql(text)}, try_cast({text} AS double), NULL)"


def _truncate_sql(value: str) -> str:
    # The cast alone would clamp 2**63 to the maximum bigint instead of returning null.
    return f"try_cast(nullif({value}, {BIGINT_LIMIT!r}) AS bigint)"


def _round_half_up_sql(text: str, scale: int) -> str:
    # Handle extreme exponents first so that the cast never has to expand them.
    magnitude = f"abs({_cast_double_sql(text)})"
    target_type = _decimal_type(scale)
    return f"""CASE
        WHEN {magnitude} < 1e-40 THEN cast(0 AS {target_type})
        WHEN {magnitude} < 1e39 THEN try_cast({text} AS {target_type})
    END"""
