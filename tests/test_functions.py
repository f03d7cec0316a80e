"""Test column expressions on edge cases, and against Python reference results on random values."""

import random
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from quoteloom.functions import exact, money
from quoteloom.functions.labels import currency_name, rank_tier, short_label
from quoteloom.functions.times import (
    HOUR,
    floor_to_interval,
    parse_instant,
    interval_index,
)
from quoteloom.operators.reshape import (
    normalize_decimals,
    normalize_integers,
    stack_columns,
)
from tests import plain_rules as plain
from tests.awkward_market import BAD_NUMBERS, NAN, NUMERIC_STRINGS
from tests.support import collect_column, create_df


@pytest.fixture
def apply(spark):
    def apply_to_values(function, data_type, values):
        return collect_column(
            create_df(spark, f"x {data_type}", [(value,) for value in values]).select(
                function("x")
            )
        )

    return apply_to_values


def random_doubles(count: int) -> list[float]:
    rng = random.Random(1)
    strings = (
        f"{rng.uniform(-10, 10):.{rng.randint(0, 17)}f}e{rng.randint(-21, 21)}"
        for _ in range(count)
    )
    return [
        *map(float, strings),
        *(2.0**power for power in range(-70, 70)),
        *BAD_NUMBERS,
    ]


def test_double_to_decimal_rounds_shortest_repr_half_even(apply):
    values = random_doubles(30_000)
    expected = [
        plain.quantize_or_none(plain.to_shortest_decimal(value), 18, ROUND_HALF_EVEN)
        for value in values
    ]
    assert apply(exact.double_to_decimal, "double", values) == expected


@pytest.mark.parametrize(
    "scale, expected", [(4, ["0.0002", "0.0004", "2.5"]), (0, ["0", "0", "2"])]
)
def test_double_to_decimal_rounds_half_even_at_custom_scale(apply, scale, expected):
    rounded = apply(
        lambda x: exact.double_to_decimal(x, scale), "double", [0.00025, 0.00035, 2.5]
    )
    assert rounded == list(map(Decimal, expected))


def test_doubles_truncate_to_bigint_or_null(apply):
    values = random_doubles(2000)
    assert apply(exact.double_to_whole, "double", values) == list(
        map(plain.whole, values)
    )


def test_numeric_strings_round_once_in_any_notation(apply):
    rng = random.Random(2)

    def random_digits(max_length: int) -> str:
        return "".join(rng.choices("00125559", k=rng.randint(0, max_length)))

    scientific = [
        f"{rng.choice('+- ')}{random_digits(3)}.{random_digits(5)}e{rng.randint(-22, -12)}"
        for _ in range(4000)
    ]
    strings = (
        NUMERIC_STRINGS
        + scientific
        + [f"{random_digits(22)}.{random_digits(21)}" for _ in range(4000)]
        + ["x25e-19"]
    )
    values = list(map(plain.number_in, strings))
    half_even = [plain.quantize_or_none(value, 18, ROUND_HALF_EVEN) for value in values]
    assert apply(exact.text_to_decimal, "string", strings) == half_even
    assert apply(exact.round_money, "string", strings) == [
        plain.quantize_or_none(value, 2) for value in values
    ]


@pytest.mark.parametrize(
    "data_type, value, expected",
    [
        ("int", 10, "10.00"),
        ("double", -1.005, "-1.01"),
        ("decimal(9,3)", Decimal("3.456"), "3.46"),
    ],
)
def test_round_money_rounds_numeric_types_half_up(apply, data_type, value, expected):
    assert apply(exact.round_money, data_type, [value]) == [Decimal(expected)]


def test_short_label_formats_exact_binary_value(apply):
    values = random_doubles(10_000) + [
        999.0,
        1e3,
        999999.0,
        1125.0,
        1375.0,
        -0.004,
        9.1e27,
        -1.7e308,
    ]
    assert apply(short_label, "double", values) == list(map(plain.label, values))
    assert apply(short_label, "string", ["2500000", "words", None]) == [
        "2.50M",
        "-",
        "-",
    ]
    assert apply(lambda x: short_label(x, 0), "long", [2_600_000]) == ["3M"]


def test_price_arithmetic_is_exact_over_full_range(spark):
    rng = random.Random(3)
    doubles = random_doubles(3000) + [9.9e19, -9.9e19] * 50
    prices = [
        plain.quantize_or_none(plain.to_shortest_decimal(value), 18)
        for value in doubles
    ]
    rates = [
        None,
        Decimal(0),
        Decimal("0.01"),
        Decimal("-1.50"),
        Decimal("1010.05"),
        Decimal("9" * 14),
    ]
    rows = [
        (rng.choice(prices), rng.choice(prices), rng.choice(rates))
        for _ in range(20_000)
    ]
    df = create_df(
        spark, "price decimal(38,18), base decimal(38,18), rate decimal(16,2)", rows
    )
    price, base, rate = map(col, df.columns)
    result_df = df.select(
        money.price_change(price, base),
        money.percent_change(price, base),
        money.convert_price(price, rate),
    )
    expected = [
        (
            plain.price_change(p, b),
            plain.price_change_percentage(p, b),
            plain.convert_price(p, r),
        )
        for p, b, r in rows
    ]
    assert list(map(tuple, result_df.collect())) == expected


def test_parse_instant_accepts_only_strict_iso_timestamps(apply):
    equivalent = [
        "2025-01-01T10:00:00.5Z",
        "2025-01-01T15:30:00.500000+05:30",
        "2025-01-01T07:00:00.50-03:00",
    ]
    assert set(apply(parse_instant, "string", equivalent)) == {
        datetime(2025, 1, 1, 10, 0, 0, 500_000)
    }
    invalid = [
        "2025-01-01",
        "2025-01-01 10:00:00Z",
        "2025-01-01T10:00:00",
        "2025-01-01T10:00:00.1234567Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T10:00:60Z",
        "2025-02-29T10:00:00Z",
        "2025-01-01T10:00:00+05:60",
        " 2025-01-01T10:00:00Z",
    ]
    assert set(apply(parse_instant, "string", invalid)) == {None}


def test_intervals_floor_before_and_after_epoch(apply):
    timestamps = [datetime(1969, 12, 31, 23, 30), datetime(1970, 1, 1, 1)]
    assert apply(lambda x: interval_index(x, HOUR), "timestamp_ntz", timestamps) == [
        -1,
        1,
    ]
    assert apply(lambda x: floor_to_interval(x, HOUR), "timestamp_ntz", timestamps)[
        0
    ] == datetime(1969, 12, 31, 23)


def test_tiers_are_disjoint_and_cover_all_ranks(apply):
    ranks = [1, 10, 11, 20, 21, 50, 51, 100, 101, 0, -1, None]
    tiers = [
        tier
        for tier in ("TOP 10", "TOP 10-20", "TOP 20-50", "TOP 50-100")
        for _ in range(2)
    ]
    assert apply(rank_tier, "int", ranks) == tiers + ["TOP +100"] * 4


def test_currency_name_ignores_case_and_surrounding_whitespace(apply):
    names = apply(currency_name, "string", ["\tusd\n", " Brl", "U SD", "", None])
    assert names == ["US Dollar", "Brazilian Real"] + ["Unknown currency"] * 3


def test_normalize_decimals_defaults_to_primitive_numeric_columns(spark):
    df = create_df(
        spark,
        "count int, price double, note string",
        [(3, 0.12345, "x"), (None, NAN, None)],
    )
    rows = normalize_decimals(df, scale=4).collect()
    assert list(map(tuple, rows)) == [(3, Decimal("0.1234"), "x"), (None, None, None)]


def test_normalize_integers_parses_scientific_notation(spark):
    df = create_df(spark, "x string", [("0.271e3",), (None,), ("NaN",), ("-2.9",)])
    assert collect_column(normalize_integers(df, ["x"])) == [271, None, None, -2]


@pytest.mark.parametrize("normalize", [normalize_decimals, normalize_integers])
def test_normalize_raises_on_non_numeric_strings(spark, normalize):
    with pytest.raises(PySparkException, match="x holds a non-number: ten"):
        normalize(create_df(spark, "x string", [("10",), ("ten",)]), ["x"]).collect()


def test_stack_columns_preserves_nulls_and_duplicates(spark):
    stacked_df = stack_columns(
        create_df(spark, "a int, b int", [(1, 1), (None, 2)]), ["a", "b"]
    )
    assert list(map(tuple, stacked_df.collect())) == [
        ("a", 1),
        ("b", 1),
        ("a", None),
        ("b", 2),
    ]
