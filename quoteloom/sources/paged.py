"""Paginated market feed source, limited to the number of assets each run requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, max_by, try_divide, zeroifnull

from quoteloom.schemas import MARKET_RECORD
from quoteloom.session import new_scratch_path
from quoteloom.sources.inputs import read_input
from quoteloom.sources.responses import (
    is_usable,
    parse_market_records,
    get_usable_pages,
    with_outcome,
)

DEFAULT_ASSET_COUNT = 100
MAX_PAGE_SIZE = 250


class PagedMarketSource:
    """Reads the responses stored in ``market_pages`` at ``feed_location``.

    By default, reads up to ``asset_count`` assets for every stored run. Pass ``runs`` to read
    specific runs, each with its own ``total_extract`` limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed_location: str,
        asset_count: int = DEFAULT_ASSET_COUNT,
        runs: DataFrame | None = None,
    ):
        self._pages = read_input(spark, feed_location, "market_pages")
        if runs is None:
            runs = self._pages.select(
                "run_id", lit(asset_count).alias("total_extract")
            ).distinct()
        self._runs = runs.select("run_id", col("total_extract").cast("long"))

    def records(self) -> DataFrame:
        """Return one row per run and rank (``place``). Failed pages leave gaps in the ranking."""
        page_size = _page_size()
        requested_count = col("total_extract")
        rank = (col("page") - 1) * page_size + col("position")
        return (
            parse_market_records(get_usable_pages(self._asked_pages()))
            .filter((col("position") <= page_size) & (rank <= requested_count))
            .select("run_id", rank.cast("int").alias("place"), *MARKET_RECORD.names)
        )

    def problems(self) -> DataFrame:
        """Return rejected runs and pages with no usable response, each with its ``reason``."""
        rejected_runs = self._runs.filter(zeroifnull("total_extract") < 1).select(
            "run_id", lit("no_assets_asked").alias("reason")
        )
        failed_pages = (
            with_outcome(self._asked_pages())
            .groupBy("run_id", "page")
            .agg(
                max_by("outcome", "response_id").alias("reason"),
                F.max(is_usable()).alias("ok"),
            )
            .filter(~col("ok"))
            .drop("ok")
        )
        return failed_pages.unionByName(rejected_runs, allowMissingColumns=True)

    def _asked_pages(self) -> DataFrame:
        valid_runs = self._runs.filter(col("total_extract") >= 1)
        last_page = ceil(try_divide("total_extract", _page_size()))
        return self._pages.join(valid_runs, "run_id").filter(
            col("page").between(1, last_page)
        )


def _page_size() -> Column:
    return least("total_extract", lit(MAX_PAGE_SIZE))


def read_paged_market_source(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Read the market feed as a ranking limited to each run's requested asset count.

    Rejected runs and failed pages are written to a new ``location``.
    """
    source = PagedMarketSource(
        spark, data_dir, runs=read_input(spark, data_dir, "poll_runs")
    )
    source.problems().write.parquet(
        location or new_scratch_path(spark, "paged-source-problems")
    )
    return source.records().select(
        "run_id",
        "place",
        "id",
        "symbol",
        "current_price",
        "market_cap",
        "market_cap_rank",
    )
