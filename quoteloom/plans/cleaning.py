"""Cleaned layer of the market feed: normalize numeric fields to exact decimals and integers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quoteloom.functions.exact import (
    BIGINT_LIMIT,
    is_malformed_number,
    round_money,
    text_to_double,
)
from quoteloom.functions.labels import short_label
from quoteloom.operators.reshape import (
    normalize_decimals,
    normalize_integers,
    stack_columns,
)
from quoteloom.plans.landing import LandingArea
from quoteloom.runs import filter_runs, exclude_runs
from quoteloom.schemas import DECIMAL_FIELDS, PRICE, WHOLE_FIELDS
from quoteloom.session import run_concurrently
from quoteloom.sources.inputs import read_input

DECIMAL_LIMIT = 10.0 ** (PRICE.precision - PRICE.scale)
_ROW_KEYS = ("run_id", "quote_id")


def normalize_snapshots(raw_quotes: DataFrame) -> DataFrame:
    """Normalize the numeric fields present in ``raw_quotes``; other columns pass through."""
    decimal_fields, integer_fields = _get_numeric_fields(raw_quotes)
    return normalize_integers(
        normalize_decimals(raw_quotes, decimal_fields), integer_fields
    )


def oversized_values(raw_quotes: DataFrame) -> DataFrame:
    """Return one row per value that overflows its target type and is normalized to null."""
    overflow_conditions = {
        name: f"abs({name}) >= {DECIMAL_LIMIT!r}" for name in DECIMAL_FIELDS
    } | {
        name: f"{name} >= {BIGINT_LIMIT!r} OR {name} < -{BIGINT_LIMIT!r}"
        for name in WHOLE_FIELDS
    }
    flagged = raw_quotes.selectExpr(
        *_ROW_KEYS,
        *(
            f"if({cond}, nanvl({name}, NULL), NULL) AS {name}"
            for name, cond in overflow_conditions.items()
        ),
    )
    overflow_rows = flagged.dropna(how="all", subset=list(overflow_conditions))
    return stack_columns(
        overflow_rows, overflow_conditions, into="value", keep=_ROW_KEYS
    ).dropna(subset="value")


def junk_values(text_quotes: DataFrame) -> DataFrame:
    """Return one row per malformed string in a numeric field."""
    decimal_fields, integer_fields = _get_numeric_fields(text_quotes)
    unpivoted = stack_columns(
        text_quotes, decimal_fields + integer_fields, into="text", keep=_ROW_KEYS
    )
    return unpivoted.filter(is_malformed_number("text"))


def clean_quotes(landing: LandingArea, raw_quotes: DataFrame) -> int:
    """Replace the input runs in the cleaned layer and report values that overflow their type."""
    draft, _ = run_concurrently(
        raw_quotes.sparkSession,
        lambda: landing.cleaned_quotes.write(normalize_snapshots(raw_quotes)),
        lambda: landing.oversized_values.replace_runs(
            oversized_values(raw_quotes), runs=raw_quotes
        ),
    )
    # Publish last so that every cleaned run already has its overflow report.
    return landing.cleaned_quotes.replace_runs(draft)


def clean_text_quotes(landing: LandingArea, text_quotes: DataFrame) -> int:
    """Clean snapshots with string-typed numeric fields. One malformed value rejects the entire run."""
    landing.junk_values.replace_runs(junk_values(text_quotes), runs=text_quotes)
    accepted = exclude_runs(text_quotes, landing.junk_values.read())
    return landing.cleaned_quotes.replace_runs(
        normalize_snapshots(accepted), runs=text_quotes
    )


def _get_numeric_fields(quotes: DataFrame) -> tuple[list[str], list[str]]:
    return (
        [name for name in DECIMAL_FIELDS if name in quotes.columns],
        [name for name in WHOLE_FIELDS if name in quotes.columns],
    )


def transform_market_snapshots(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Convert raw doubles to exact decimals and integers to avoid floating-point drift in later sums.

    Writes the cleaned layer at ``location`` and returns its numeric fields, one row per landed quote.
    """
    landing = LandingArea(spark, location)
    clean_quotes(landing, read_input(spark, data_dir, "market_quotes"))
    cleaned = landing.cleaned_quotes.read()
    return cleaned.select("quote_id", "run_id", "id", *DECIMAL_FIELDS, *WHOLE_FIELDS)


def normalize_text_snapshots(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Clean snapshots with string-typed numeric fields, rejecting any run with a malformed number.

    Writes accepted runs and the malformed-value report at ``location``. Returns every row, with null
    numeric fields for rejected runs.
    """
    text_quotes = read_input(spark, data_dir, "text_quotes")
    landing = LandingArea(spark, location)
    clean_text_quotes(landing, text_quotes)
    decimal_fields, integer_fields = _get_numeric_fields(text_quotes)
    accepted = landing.cleaned_quotes.read().select(
        "quote_id",
        "run_id",
        lit(False).alias("rejected"),
        *decimal_fields,
        *integer_fields,
    )
    rejected = filter_runs(text_quotes, landing.junk_values.read()).select(
        "quote_id", "run_id", lit(True).alias("rejected")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def format_text_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format market cap and 24h change strings as two-decimal amounts and short labels.

    Malformed values are tolerated.
    """
    unpivoted = stack_columns(
        read_input(spark, data_dir, "text_quotes"),
        ["market_cap", "price_change_24h"],
        into="raw_text",
        keep=["quote_id"],
    )
    return unpivoted.withColumn("number", text_to_double("raw_text")).select(
        *unpivoted.columns,
        round_money("raw_text").alias("amount"),
        short_label("number").alias("label"),
    )
