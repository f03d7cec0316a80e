"""Incremental tier totals computed directly from incoming JSON pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rank

from quoteloom.functions.exact import double_to_whole
from quoteloom.functions.labels import rank_tier
from quoteloom.functions.times import parse_instant
from quoteloom.runs import filter_runs
from quoteloom.schemas import INT, LONG, MONEY, TEXT, TIME, build_schema
from quoteloom.sources.inputs import stream_input
from quoteloom.sources.responses import parse_market_records, get_usable_pages
from quoteloom.streaming.job import StreamJob


class PageTierTotals(StreamJob):
    """Maintains totals per run and tier, regardless of the arrival order of pages, retries and duplicates.

    Per-response totals are stored so that an earlier attempt at a page can still replace a later
    attempt that arrived first.
    """

    caches_batch = False

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        schema = build_schema(
            run_id=LONG,
            ranking=TEXT,
            records=LONG,
            rank_date=TIME,
            total_market_cap=MONEY,
        )
        self.responses = self.table(
            "responses", build_schema(schema, page=INT, response_id=LONG)
        )
        self.totals = self.table("totals", schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        staged = self.responses.write(_aggregate_by_response(batch))
        if not staged.rows:
            return
        incoming = self.responses.read_folders(staged.folders)
        existing = filter_runs(self.responses.read(staged.runs), incoming)
        self.totals.replace_runs(
            _aggregate_by_run(incoming.unionByName(existing).distinct())
        )
        self.responses.publish(add=staged.folders)

    def result(self) -> DataFrame:
        return self.totals.read()


def _aggregate_by_response(pages: DataFrame) -> DataFrame:
    fields = "market_cap", "market_cap_rank", "last_updated"
    return (
        parse_market_records(get_usable_pages(pages), fields)
        .groupBy("run_id", "page", "response_id", rank_tier().alias("ranking"))
        .agg(
            count("*").alias("records"),
            F.max(parse_instant("last_updated")).alias("rank_date"),
            F.sum(double_to_whole("market_cap").cast(MONEY)).alias("total_market_cap"),
        )
    )


def _aggregate_by_run(responses: DataFrame) -> DataFrame:
    attempt = rank().over(Window.partitionBy("run_id", "page").orderBy("response_id"))
    return (
        responses.withColumn("attempt", attempt)
        .filter(col("attempt") == 1)
        .groupBy("run_id", "ranking")
        .agg(
            F.sum("records").alias("records"),
            F.max("rank_date").alias("rank_date"),
            F.sum("total_market_cap").alias("total_market_cap"),
        )
    )


def stream_page_tier_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update tier totals directly from incoming pages, without waiting for a warehouse load.

    Processes all available ``market_pages`` and returns the totals per run and tier stored at ``location``.
    """
    return PageTierTotals(spark, location).catch_up(
        stream_input(spark, data_dir, "market_pages")
    )
