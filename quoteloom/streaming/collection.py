"""Incremental warehouse loading from a stream of landed runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from quoteloom.plans.cleaning import normalize_snapshots
from quoteloom.plans.facts import build_fact_report
from quoteloom.plans.loading import load_steps, run_steps
from quoteloom.plans.maintenance import compact_warehouse
from quoteloom.plans.rates import get_valid_rates
from quoteloom.plans.warehouse import Warehouse
from quoteloom.schemas import RAW_QUOTES, RAW_RATES, build_schema
from quoteloom.session import truncate_lineage
from quoteloom.sources.inputs import read_inputs
from quoteloom.streaming.inbox import replay_in_order
from quoteloom.streaming.job import StreamJob, union_feeds, split_feeds

LANDED_RUNS = build_schema(RAW_QUOTES, RAW_RATES, is_rate=BooleanType())


class MarketCollection(StreamJob):
    """Loads a stream of complete runs, as produced by ``union_feeds``, into the warehouse at ``location``.

    The warehouse is the only state. Loading skips finished runs, so replaying a batch is idempotent.
    """

    caches_batch = False

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        self.warehouse = Warehouse(spark, self.location)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        quotes, rates = split_feeds(batch)
        # Filters on a micro-batch are not pushed down, so each use of the rates would rescan all quotes.
        cleaned_rates = truncate_lineage(get_valid_rates(rates))
        run_steps(
            load_steps(self.warehouse, normalize_snapshots(quotes), cleaned_rates)
        )

    def compact(self) -> None:
        compact_warehouse(self.warehouse)

    def result(self) -> DataFrame:
        return self.warehouse.fact_quotes.read()


def stream_market_collection(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the warehouse incrementally, carrying prices and rates forward across batches and restarts.

    Streams the landed runs in order into the warehouse at ``location`` and returns its quote facts.
    """
    landed_runs = union_feeds(
        *read_inputs(spark, data_dir, "market_quotes", "fx_quotes")
    )
    return build_fact_report(
        replay_in_order(MarketCollection(spark, location), landed_runs, deliveries=3)
    )
