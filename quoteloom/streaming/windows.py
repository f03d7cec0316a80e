"""Event-time windows that are updated by late data: hourly candles, sliding ranges and sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from quoteloom.analytics.prices import ohlc_aggregates
from quoteloom.analytics.ticks import (
    deduplicate_ticks,
    filter_timestamped_quotes,
    filter_priced_quotes,
)
from quoteloom.functions.times import (
    HOUR,
    MINUTE,
    POLL_INTERVAL,
    floor_to_interval,
    micros_between,
)
from quoteloom.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from quoteloom.sources.inputs import stream_input
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.state import get_time_ranges


class HourlyCandles(StreamJob):
    """Maintains one OHLC candle per asset and hour.

    A later quote can replace the tick that set a high or low, so quotes are kept in state and
    used to recompute the candles affected by each batch.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        key_schema = build_schema(id=TEXT, hour_start=TIME)
        quote_schema = build_schema(
            key_schema, last_updated=TIME, quote_id=LONG, price=DOUBLE
        )
        candle_schema = build_schema(
            key_schema,
            open_price=DOUBLE,
            high_price=DOUBLE,
            low_price=DOUBLE,
            close_price=DOUBLE,
            ticks=LONG,
        )
        self.quotes = self.timed_state("quotes", quote_schema, "hour_start")
        self.candles = self.timed_state(
            "candles", candle_schema, "hour_start", keys=key_schema.names
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        quotes = filter_priced_quotes(stream).withColumn(
            "hour_start", floor_to_interval("last_updated", HOUR)
        )
        return quotes.select(self.quotes.schema.names)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = ["id", "hour_start"]
        existing = self.quotes.during(
            get_time_ranges(batch, "hour_start"), like=batch.select(key_cols)
        )
        ticks = deduplicate_ticks(batch.unionByName(existing), "hour_start")
        self.candles.record(ticks.groupBy(key_cols).agg(*ohlc_aggregates()), batch_id)
        self.quotes.record(batch, batch_id)

    def result(self) -> DataFrame:
        return self.candles.read()


class SlidingRanges(StreamJob):
    """Flags one-hour windows, sliding every ten minutes, with a price range of at least ``threshold_pct``.

    Quotes are pre-aggregated per asset into ten-minute slots before they fan out into windows. A
    range can only widen, so a flagged window never has to be retracted.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, threshold_pct: float = 2
    ):
        super().__init__(spark, location)
        self.threshold_pct = threshold_pct
        price_fields = {"high_price": DOUBLE, "low_price": DOUBLE}
        slot_schema = build_schema(id=TEXT, slot=TIME, **price_fields)
        window_schema = build_schema(
            id=TEXT, window_start=TIME, **price_fields, range_pct=DOUBLE
        )
        self.slots = self.timed_state("slots", slot_schema, "slot")
        self.flagged = self.timed_state(
            "flagged", window_schema, "window_start", keys=["id", "window_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        slot = floor_to_interval("last_updated", POLL_INTERVAL).alias("slot")
        return filter_priced_quotes(stream).select("id", slot, "price")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        slots = batch.groupBy("id", "slot").agg(*self._extremes("price", "price"))
        time_ranges = get_time_ranges(batch, "slot", HOUR - POLL_INTERVAL)
        existing = self.slots.during(time_ranges, like=batch.select("id"))
        price_ranges = (
            slots.withColumn("is_new", lit(True))
            .union(existing.withColumn("is_new", lit(False)))
            .groupBy(
                "id", window("slot", "1 hour", "10 minutes").start.alias("window_start")
            )
            .agg(
                *self._extremes("high_price", "low_price"),
                F.max("is_new").alias("touched")
            )
            .withColumn("range_pct", 100 * (col("high_price") / col("low_price") - 1))
        )
        flagged_windows = price_ranges.filter(
            col("touched") & (col("range_pct") >= self.threshold_pct)
        )
        self.flagged.record(flagged_windows, batch_id)
        self.slots.record(slots, batch_id)

    def result(self) -> DataFrame:
        return self.flagged.read()

    @staticmethod
    def _extremes(high_col: str, low_col: str) -> tuple[Column, Column]:
        return F.max(high_col).alias("high_price"), F.min(low_col).alias("low_price")


class QuoteSessions(StreamJob):
    """Sessionizes each asset's quotes, starting a new session when they are more than ``gap`` apart.

    Quotes in the same time bucket of length ``gap`` always share a session, so each bucket is first
    aggregated to one row. The rows to merge per asset are then bounded by time span, not quote volume.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, gap: int = 30 * MINUTE
    ):
        super().__init__(spark, location)
        self.gap = gap
        session_schema = build_schema(
            id=TEXT, first_quote=TIME, last_quote=TIME, polls=LONG
        )
        self.sessions = self.timed_state(
            "sessions",
            session_schema,
            "last_quote",
            keys=["id", "last_quote"],
            start="first_quote",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped_quotes(stream).select("id", "last_updated")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        buckets = batch.groupBy(
            "id", floor_to_interval("last_updated", self.gap).alias("block")
        ).agg(
            F.min("last_updated").alias("first_quote"),
            F.max("last_updated").alias("last_quote"),
            count("*").alias("polls"),
        )
        affected = self.sessions.during(
            get_time_ranges(batch, "last_updated", self.gap), like=batch.select("id")
        )
        merged = self._merge(buckets.drop("block").union(affected)).select(
            affected.columns
        )
        self.sessions.record(
            merged.subtract(affected), batch_id, withdrawn=affected.subtract(merged)
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _merge(self, intervals: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("id").orderBy("first_quote", "last_quote")
        previous_end = F.max("last_quote").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_break", micros_between(previous_end, "first_quote") > self.gap
            )
            .withColumn("session", count_if("after_break").over(window_spec))
            .groupBy("id", "session")
            .agg(
                F.min("first_quote").alias("first_quote"),
                F.max("last_quote").alias("last_quote"),
                F.sum("polls").alias("polls"),
            )
        )


def stream_hourly_candles(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update hourly open, high, low and close prices as quotes arrive, including late quotes.

    Processes all available ``market_quotes`` and returns the candles stored at ``location``.
    """
    return HourlyCandles(spark, location).catch_up(
        stream_input(spark, data_dir, "market_quotes")
    )


def stream_sliding_ranges(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Flag assets with a price range of at least 2% in a one-hour window that slides every ten minutes.

    Processes all available ``market_quotes`` and returns the flagged windows stored at ``location``.
    """
    return SlidingRanges(spark, location).catch_up(
        stream_input(spark, data_dir, "market_quotes")
    )


def stream_quote_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize each asset's quotes to identify periods of inactivity.

    Processes all available ``market_quotes`` and returns the sessions stored at ``location``,
    including open sessions.
    """
    return QuoteSessions(spark, location).catch_up(
        stream_input(spark, data_dir, "market_quotes")
    )
