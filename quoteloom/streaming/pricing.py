"""Peso prices computed by joining quote and exchange rate streams that arrive independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from quoteloom.functions.numbers import is_finite, is_positive
from quoteloom.functions.times import POLL_INTERVAL, parse_instant, abs_micros_between
from quoteloom.operators.nearest import join_nearest
from quoteloom.operators.ranking import first_per_group
from quoteloom.operators.reshape import with_column_no_pushdown
from quoteloom.schemas import DOUBLE, LONG, SOURCE_CURRENCY, TEXT, TIME, build_schema
from quoteloom.sources.inputs import stream_input
from quoteloom.streaming.job import StreamJob, union_feeds, split_feeds
from quoteloom.streaming.state import get_time_ranges

RATE_TOLERANCE = POLL_INTERVAL
_QUOTE_SCHEMA = build_schema(
    quote_id=LONG, id=TEXT, last_updated=TIME, current_price=DOUBLE
)


class LivePesoPrices(StreamJob):
    """Converts each quote in a ``union_feeds`` stream to pesos at the nearest rate within ten minutes.

    Quotes are stored immediately, with a null rate if none matches, and are repriced when a rate
    within the tolerance arrives later.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        rate_schema = build_schema(rate_time=TIME, rate=DOUBLE)
        self.rates = self.timed_state(
            "rates", build_schema(rate_schema, run_id=LONG), "rate_time"
        )
        price_schema = build_schema(_QUOTE_SCHEMA, rate_schema, price_ars=DOUBLE)
        self.prices = self.timed_state(
            "prices", price_schema, "last_updated", keys=["quote_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_rate = col("is_rate")
        is_valid_rate = (col("moneda") == SOURCE_CURRENCY) & is_positive("venta")
        valid = stream.filter(
            when(is_rate, is_valid_rate).otherwise(is_finite("current_price"))
        )
        event_time = parse_instant(coalesce("last_updated", "fecha_actualizacion"))
        parsed = with_column_no_pushdown(valid, "last_updated", event_time).filter(
            col("last_updated").isNotNull()
        )
        return parsed.select(is_rate, "run_id", "venta", *_QUOTE_SCHEMA.names)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        quotes, rates = split_feeds(batch)
        rates = rates.select(
            "run_id", col("last_updated").alias("rate_time"), col("venta").alias("rate")
        )
        self.rates.record(_dedupe_rates(rates), batch_id)
        # Quotes affected by a new rate may also match stored rates, so look up rates at twice the tolerance.
        affected = self.prices.during(
            get_time_ranges(rates, "rate_time", RATE_TOLERANCE)
        )
        candidate_rates = self.rates.during(
            get_time_ranges(batch, "last_updated", 2 * RATE_TOLERANCE)
        )
        to_reprice = affected.join(quotes, "quote_id", "left_anti")
        priced = _with_peso_price(
            quotes.select(_QUOTE_SCHEMA.names).union(
                to_reprice.select(_QUOTE_SCHEMA.names)
            ),
            candidate_rates,
        )
        self.prices.record(priced.select(affected.columns).subtract(affected), batch_id)

    def result(self) -> DataFrame:
        return self.prices.read().drop("current_price")


def _dedupe_rates(rates: DataFrame) -> DataFrame:
    return first_per_group(rates, ["rate_time"], "run_id", "rate")


def _with_peso_price(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    matched = join_nearest(quotes, _dedupe_rates(rates), "last_updated", "rate_time")
    in_tolerance = abs_micros_between("last_updated", "rate_time") <= RATE_TOLERANCE
    with_rate = matched.withColumns(
        {name: when(in_tolerance, col(name)) for name in ("rate_time", "rate")}
    )
    return with_rate.withColumn("price_ars", col("current_price") * col("rate"))


def stream_live_peso_prices(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Convert quotes to pesos using only rates within ``RATE_TOLERANCE``, regardless of arrival order.

    Processes all available ``market_quotes`` and ``fx_quotes`` and returns the prices stored at ``location``.
    """
    streams = (
        stream_input(spark, data_dir, name) for name in ("market_quotes", "fx_quotes")
    )
    return LivePesoPrices(spark, location).catch_up(union_feeds(*streams))
