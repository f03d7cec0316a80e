"""Asset identity checks: attribute change history and ticker symbol collisions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, struct, translate, trim

from quoteloom.functions.numbers import finite_or_null
from quoteloom.operators.joins import join_aggregate
from quoteloom.operators.ranking import with_row_number
from quoteloom.operators.series import Series
from quoteloom.runs import RunRange
from quoteloom.session import truncate_lineage, new_scratch_path
from quoteloom.sinks.table import Table
from quoteloom.sources.inputs import read_input

ATTRIBUTES = ("symbol", "name", "image")


def build_attribute_versions(raw_quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per asset and range of runs with unchanged attributes."""
    polls = (
        raw_quotes.dropna(subset=["id", *ATTRIBUTES])
        .groupBy("id", "run_id")
        .agg(min_by(struct(*ATTRIBUTES), "quote_id").alias("attributes"))
    )
    versions = truncate_lineage(
        Series.by_run(["id"], RunRange.of(raw_quotes))
        .with_streak(polls, "attributes")
        .groupBy("id", col("streak").cast("int").alias("version"), "attributes")
        .agg(F.min("run_id").alias("valid_from_run"), count("*").alias("polls"))
    )
    next_versions = versions.select(
        "id",
        (col("version") - 1).alias("version"),
        col("valid_from_run").alias("valid_to_run"),
    )
    return versions.join(next_versions, ["id", "version"], "left").select(
        "id", "version", "attributes.*", "valid_from_run", "valid_to_run", "polls"
    )


def find_ticker_collisions(raw_quotes: DataFrame) -> DataFrame:
    """Find assets that share their latest symbol, ranked by descending market cap within each ticker."""
    latest_quote = F.max(struct("run_id", "quote_id", "symbol", "market_cap")).alias(
        "quote"
    )
    ticker = translate(trim("quote.symbol"), ascii_uppercase, ascii_lowercase)
    assets = (
        raw_quotes.dropna(subset=["id", "symbol"])
        .groupBy("id")
        .agg(latest_quote)
        .select(
            ticker.alias("ticker"),
            "id",
            finite_or_null("quote.market_cap").alias("market_cap"),
        )
        .filter(col("ticker") != "")
    )
    collisions = (
        assets.groupBy("ticker")
        .agg(count("*").alias("assets"))
        .filter(col("assets") > 1)
    )
    ranked = with_row_number(
        join_aggregate(assets, collisions, ["ticker"]),
        ["ticker"],
        desc("market_cap"),
        "id",
    )
    return ranked.select(
        "ticker", "id", "assets", col("place").cast("int"), "market_cap"
    )


def asset_attribute_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Record the history of each asset's symbol, name and image, which the dimension does not track.

    Writes the versions to ``location`` and returns them. Current versions have a null ``valid_to_run``.
    """
    versions = build_attribute_versions(read_input(spark, data_dir, "market_quotes"))
    table = Table(
        spark, location or new_scratch_path(spark, "asset-versions"), versions.schema
    )
    table.overwrite(versions)
    return table.read()


def shared_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report assets that share a ticker symbol, ranked by descending market cap."""
    return find_ticker_collisions(read_input(spark, data_dir, "market_quotes"))
