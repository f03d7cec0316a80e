"""Human-readable labels for amounts, ranks and currencies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_replace,
    try_element_at,
    upper,
    when,
)

from quoteloom.functions.exact import quote_identifier

# Magnitude thresholds and their suffixes.
MAGNITUDES = ((1e12, "T"), (1e9, "B"), (1e6, "M"), (1e3, "K"))
MISSING_AMOUNT_LABEL = "-"

# Rank tiers as (min rank, max rank, label).
TIERS = (
    (1, 10, "TOP 10"),
    (11, 20, "TOP 10-20"),
    (21, 50, "TOP 20-50"),
    (51, 100, "TOP 50-100"),
)
OTHER_TIER = "TOP +100"

# ISO 4217 codes and their English names.
CURRENCY_NAMES = {
    "ARS": "Argentine Peso",
    "AUD": "Australian Dollar",
    "BRL": "Brazilian Real",
    "CAD": "Canadian Dollar",
    "CHF": "Swiss Franc",
    "CNY": "Chinese Yuan",
    "EUR": "Euro",
    "GBP": "British Pound",
    "JPY": "Japanese Yen",
    "MXN": "Mexican Peso",
    "USD": "US Dollar",
}
UNKNOWN_CURRENCY = "Unknown currency"


def short_label(name: str, decimals: int = 2) -> Column:
    """Format the amount in column ``name`` with a magnitude suffix, such as ``1.52B``.

    The suffix is chosen before rounding, so 999,999 becomes ``1000.00K``. Anything that is not a
    finite number is formatted as ``-``.
    """
    amount = f"try_cast({quote_identifier(name)} AS double)"
    divisor_cases = " ".join(
        f"WHEN abs({amount}) >= {unit:e} THEN {unit:e}" for unit, _ in MAGNITUDES
    )
    suffix_cases = " ".join(
        f"WHEN abs({amount}) >= {unit:e} THEN '{suffix}'" for unit, suffix in MAGNITUDES
    )
    max_unit = MAGNITUDES[0][0]
    zero_fraction = f"{0:.{decimals}f}"[1:]
    formatted_number = f"""CASE
        WHEN abs({amount}) < {max_unit * 2**53!r}
            THEN replace(format_number({amount} / CASE {divisor_cases} ELSE 1 END, {decimals}), ',')
        WHEN abs({amount}) < double('Infinity')
            THEN {_exact_digits_sql(f"({amount} / {max_unit:e})")} || '{zero_fraction}'
    END"""
    return expr(
        f"coalesce({formatted_number} || CASE {suffix_cases} ELSE '' END, '{MISSING_AMOUNT_LABEL}')"
    )


def _exact_digits_sql(value: str) -> str:
    """Build SQL for the exact digits of a double of 2**53 or more, which ``format_number`` would zero-pad.

    The value is reconstructed by repeatedly doubling its leading bits, stored in groups of 18 digits.
    """
    exponent = f"int(greatest(floor(log2(abs({value}))) - 55, 0))"
    radix = 10**18
    return f"""if({value} < 0, '-', '') || trim(LEADING '0' FROM aggregate(
        array_repeat(0, {exponent}),
        array_append(array_repeat(0L, 17), bigint(abs({value}) / pow(2, {exponent}))),
        (_groups, _) -> transform(_groups, (_digits, _at) ->
            _digits * 2 % {radix} + if(get(_groups, _at + 1) >= {radix // 2}, 1, 0)),
        _groups -> array_join(transform(_groups, _digits -> format_string('%018d', _digits)), '')))"""


def rank_tier(name: str = "market_cap_rank") -> Column:
    """Map the rank in column ``name`` to its tier. Null and out-of-range ranks map to ``OTHER_TIER``."""
    cases = (
        f"WHEN {quote_identifier(name)} BETWEEN {low} AND {high} THEN '{tier}'"
        for low, high, tier in TIERS
    )
    return expr(f"CASE {' '.join(cases)} ELSE '{OTHER_TIER}' END")


def currency_name(code: Column | str) -> Column:
    """Look up a currency name by code, ignoring case and surrounding whitespace."""
    entries = ", ".join(
        f"'{iso_code}', '{name}'" for iso_code, name in CURRENCY_NAMES.items()
    )
    lookup_key = regexp_replace(upper(code), r"(?U)^\s+|\s+\z", "")
    return coalesce(
        try_element_at(expr(f"map({entries})"), lookup_key), lit(UNKNOWN_CURRENCY)
    )


def direction_label(change: Column) -> Column:
    return when(change > 0, "up").otherwise("down")
