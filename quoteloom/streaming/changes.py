"""Change feeds: price alerts, exchange rate changes and deduplicated quotes."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct

from quoteloom.analytics.ticks import filter_priced_quotes
from quoteloom.operators.series import Series, running_max
from quoteloom.plans.rates import get_valid_rates
from quoteloom.runs import RunRange
from quoteloom.schemas import DOUBLE, LONG, RATE, TEXT, TIME, build_schema
from quoteloom.sinks.table import Table
from quoteloom.sources.inputs import read_input, stream_input
from quoteloom.streaming.inbox import replay_in_order
from quoteloom.streaming.job import StreamJob, should_apply_batch
from quoteloom.streaming.state import get_time_ranges


class _ChangeTrackingJob(StreamJob):
    """Tracks a value per key across complete runs in run order, accepting only strictly newer readings.

    ``state`` holds each key's last accepted reading in three columns: key, event time and value.
    """

    state: Table
    events: Table

    @abstractmethod
    def readings(self, batch: DataFrame) -> DataFrame:
        """Return at most one reading per key and run."""

    @abstractmethod
    def events_of(self, accepted: DataFrame) -> DataFrame:
        """Derive events from accepted readings, whose ``previous`` column holds the prior reading."""

    def update(self, batch: DataFrame, batch_id: int) -> None:
        key_col, time_col, value_col = self.state.schema.names
        # State rows have a null run_id, so they sort before every run in the batch.
        new_readings = self.readings(batch).select(
            key_col, "run_id", time_col, value_col
        )
        readings = new_readings.unionByName(self.state.read(), allowMissingColumns=True)
        is_state_row = col("run_id").isNull()
        # Break event-time ties by earliest arrival, since that is the reading that was accepted.
        sort_key = struct(time_col, is_state_row, bitwise_not("run_id"), value_col)
        if should_apply_batch(self.events, batch_id):
            series = Series.by_run([key_col], RunRange.of(batch))
            with_previous = series.with_earlier(
                readings, previous=running_max(sort_key)
            )
            is_newer = col("previous").isNull() | (
                col(time_col) > col("previous")[time_col]
            )
            accepted = with_previous.filter(~is_state_row & is_newer)
            self.events.append(self.events_of(accepted), batch=batch_id)
        latest = readings.groupBy(key_col).agg(F.max(sort_key).alias("reading"))
        self.state.overwrite(latest.select(key_col, "reading.*"))

    def result(self) -> DataFrame:
        return self.events.read()


class PriceAlerts(_ChangeTrackingJob):
    """Emits an alert when an asset's price moves by at least ``threshold_pct`` from its previous quote."""

    def __init__(
        self, spark: SparkSession, location: str | None = None, threshold_pct: float = 5
    ):
        super().__init__(spark, location)
        self.threshold_pct = threshold_pct
        state_schema = build_schema(id=TEXT, last_updated=TIME, price=DOUBLE)
        alert_schema = build_schema(
            run_id=LONG,
            id=TEXT,
            last_updated=TIME,
            previous_time=TIME,
            price=DOUBLE,
            previous_price=DOUBLE,
            change_pct=DOUBLE,
        )
        self.state, self.events = self.table("last_prices", state_schema), self.table(
            "alerts", alert_schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_priced_quotes(stream).select(
            "id", "run_id", "quote_id", "last_updated", "price"
        )

    def readings(self, batch: DataFrame) -> DataFrame:
        latest = F.max(struct("last_updated", bitwise_not("quote_id"), "price")).alias(
            "quote"
        )
        return (
            batch.groupBy("id", "run_id").agg(latest).select("id", "run_id", "quote.*")
        )

    def events_of(self, accepted: DataFrame) -> DataFrame:
        price_changes = accepted.withColumns(
            {
                "previous_time": col("previous.last_updated"),
                "previous_price": col("previous.price"),
                "change_pct": 100 * (col("price") / col("previous.price") - 1),
            }
        )
        return price_changes.filter(F.abs("change_pct") >= self.threshold_pct)


class RateChanges(_ChangeTrackingJob):
    """Emits an event when the exchange rate changes, ignoring duplicate and out-of-order rates."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        rate_fields = {"exchange_rate_date": TIME, "exchange_rate": RATE}
        self.state = self.table(
            "last_rate", build_schema(target_currency_id=TEXT, **rate_fields)
        )
        self.events = self.table(
            "changes", build_schema(run_id=LONG, **rate_fields, previous_rate=RATE)
        )

    def readings(self, batch: DataFrame) -> DataFrame:
        has_timestamp = col("exchange_rate_date").isNotNull()
        return get_valid_rates(batch).filter(has_timestamp & (col("exchange_rate") > 0))

    def events_of(self, accepted: DataFrame) -> DataFrame:
        previous_rate = col("previous.exchange_rate")
        changed = accepted.filter(~col("exchange_rate").eqNullSafe(previous_rate))
        return changed.withColumn("previous_rate", previous_rate)


class DistinctQuotes(StreamJob):
    """Deduplicates quotes by asset, timestamp and price, however late a duplicate arrives."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        quote_schema = build_schema(id=TEXT, last_updated=TIME, current_price=DOUBLE)
        self.quotes = self.timed_state("quotes", quote_schema, "last_updated")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_priced_quotes(stream).select(
            "id", "last_updated", col("price").alias("current_price")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.quotes.during(get_time_ranges(batch, "last_updated"))
        self.quotes.record(
            batch.distinct().join(existing, batch.columns, "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self.quotes.read()


def stream_price_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Emit an alert when an asset's price moves by at least 5% from its last known quote.

    Streams the landed runs in order and returns the alerts stored at ``location``.
    """
    quotes = read_input(spark, data_dir, "market_quotes")
    prices = quotes.select("run_id", "quote_id", "id", "last_updated", "current_price")
    return replay_in_order(PriceAlerts(spark, location), prices)


def stream_rate_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the exchange rate only when its value changes.

    Streams the landed rates in order and returns the changes stored at ``location``.
    """
    return replay_in_order(
        RateChanges(spark, location), read_input(spark, data_dir, "fx_quotes")
    )


def stream_distinct_quotes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the polled feed into a change feed that emits each distinct quote once.

    Processes all available ``market_quotes`` and returns the quotes stored at ``location``.
    """
    return DistinctQuotes(spark, location).catch_up(
        stream_input(spark, data_dir, "market_quotes")
    )
