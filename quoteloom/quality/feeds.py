"""Feed health checks: response failures in both feeds and schema drift in the market feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    parse_json,
    posexplode_outer,
    to_date,
    zeroifnull,
)

from quoteloom.functions.payloads import json_type
from quoteloom.session import truncate_lineage
from quoteloom.sources.inputs import read_input, read_inputs
from quoteloom.sources.responses import get_usable_pages, with_outcome


def summarize_response_outcomes(
    pages: DataFrame, rate_responses: DataFrame
) -> DataFrame:
    """Count distinct responses, runs and duplicate deliveries per feed, day and outcome."""
    responses_by_feed = {
        "market": with_outcome(pages),
        "fx": with_outcome(rate_responses, lone_object=True),
    }
    day = to_date("run_ts").alias("day")
    market, rates = (
        df.select(lit(feed).alias("feed"), day, "outcome", "run_id", "response_id")
        for feed, df in responses_by_feed.items()
    )
    return (
        market.union(rates)
        .groupBy(*market.columns)
        .agg(count("*").alias("deliveries"))
        .groupBy("feed", "day", "outcome")
        .agg(
            count("*").alias("responses"),
            count_distinct("run_id").alias("runs"),
            F.sum(col("deliveries") - 1).alias("redelivered"),
        )
    )


def profile_payload_fields(pages: DataFrame) -> DataFrame:
    """Return the frequency and first and last run of each field and JSON type in the market records."""
    records = explode(parse_json("body").cast("array<map<string, variant>>"))
    # An empty object has no keys but still counts as a record, hence the outer explode.
    fields = (
        get_usable_pages(pages)
        .select("run_id", records.alias("record"))
        .select("run_id", posexplode_outer("record").alias("index", "field", "value"))
    )
    field_stats = truncate_lineage(
        fields.groupBy("field", json_type("value").alias("json_type")).agg(
            count("*").alias("records"),
            count_if(zeroifnull("index") == 0).alias("records_opened"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
    )
    share = col("records") / field_stats.agg(F.sum("records_opened")).scalar()
    return field_stats.filter(col("field").isNotNull()).select(
        "field",
        "json_type",
        "records",
        share.alias("share"),
        "first_run_id",
        "last_run_id",
    )


def feed_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily outcome counts per feed, including failed, empty and malformed responses."""
    return summarize_response_outcomes(
        *read_inputs(spark, data_dir, "market_pages", "fx_responses")
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the market feed's fields, their JSON types and when each was first and last seen."""
    return profile_payload_fields(read_input(spark, data_dir, "market_pages"))
