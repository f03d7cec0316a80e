"""Batch polling: request data not yet landed, log every response and land the usable ones."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    dense_rank,
    explode,
    lit,
    octet_length,
    sequence,
    zeroifnull,
)

from quoteloom.operators.ranking import first_per_group, with_row_number
from quoteloom.plans.extract import (
    is_supported_pair,
    land_market_pages,
    land_rate_responses,
)
from quoteloom.plans.landing import LandingArea
from quoteloom.runs import RunRange, filter_runs, exclude_runs
from quoteloom.schemas import MARKET_PAGES, SOURCE_CURRENCY, TARGET_CURRENCY
from quoteloom.session import run_concurrently
from quoteloom.sources.inputs import read_inputs
from quoteloom.sources.paged import DEFAULT_ASSET_COUNT, MAX_PAGE_SIZE
from quoteloom.sources.responses import is_usable, with_outcome

MARKET, RATE = "market", "fx"
_REQUEST_KEYS = ["feed", "run_id", "page", "attempt"]

# Adds ``status`` and ``body`` to a DataFrame of requests.
Feeds = Callable[[DataFrame], DataFrame]


def build_replay_feeds(
    spark: SparkSession, market_location: str, rate_location: str
) -> Feeds:
    """Build feeds that replay stored responses, returning a page's nth response on its nth attempt."""
    reader = spark.read.schema(MARKET_PAGES)
    market = reader.parquet(market_location).withColumn("feed", lit(MARKET))
    rates = reader.parquet(rate_location).withColumns(
        {"page": lit(1), "feed": lit(RATE)}
    )
    attempt = dense_rank().over(
        Window.partitionBy("feed", "run_id", "page").orderBy("response_id")
    )

    def replay_responses(requests: DataFrame) -> DataFrame:
        responses = filter_runs(market.union(rates), requests).withColumn(
            "attempt", attempt
        )
        deduplicated = first_per_group(responses, _REQUEST_KEYS, "response_id")
        return requests.join(
            deduplicated.select(*_REQUEST_KEYS, "status", "body"), _REQUEST_KEYS, "left"
        )

    return replay_responses


@dataclass(frozen=True)
class Poller:
    """Polls ``feeds`` and writes the responses to a landing area.

    ``asset_count`` and ``pair`` are defaults used when the runs lack the corresponding columns.
    ``landed_elsewhere`` maps each feed to rows stored outside the landing area whose runs are
    treated as already landed.
    """

    landing: LandingArea
    feeds: Feeds
    asset_count: int = DEFAULT_ASSET_COUNT
    pair: tuple[str, str] = (SOURCE_CURRENCY, TARGET_CURRENCY)
    landed_elsewhere: dict[str, DataFrame] = field(default_factory=dict)

    def poll(self, runs: DataFrame) -> int:
        """Make one attempt to fetch the missing data for ``runs`` and return the request count.

        Responses logged by an interrupted poll are landed first, so they are not fetched again.
        """
        self._land_recorded()
        span = RunRange.of(runs)
        if span is None:
            return 0
        response_log = self.landing.responses
        last_response_id = response_log.note("issued") or 0
        requests = with_row_number(self._requests(runs, span), [], *_REQUEST_KEYS)
        draft = response_log.write(
            self.feeds(
                requests.withColumn("response_id", last_response_id + col("place"))
            )
        )
        pending_batch = draft.runs and [last_response_id, *draft.runs]
        response_log.publish(
            add=draft.folders,
            issued=last_response_id + draft.rows,
            unlanded=pending_batch,
        )
        self._land_recorded()
        return draft.rows

    def _requests(self, runs: DataFrame, span: RunRange) -> DataFrame:
        source, target = self.pair
        defaults = {
            "total_extract": self.asset_count,
            "source_currency": source,
            "target_currency": target,
        }
        runs = runs.withColumns(
            {name: lit(defaults[name]) for name in defaults.keys() - runs.columns}
        )
        pages = explode(
            sequence(lit(1), ceil(col("total_extract") / MAX_PAGE_SIZE).cast("int"))
        )

        def build_feed_requests(
            feed: str, landed: DataFrame, is_eligible: Column, page: Column
        ) -> DataFrame:
            pending_runs = exclude_runs(runs.filter(is_eligible), landed)
            if feed in self.landed_elsewhere:
                pending_runs = exclude_runs(
                    pending_runs, self.landed_elsewhere[feed].filter(span.condition())
                )
            return pending_runs.select(
                lit(feed).alias("feed"), "run_id", "run_ts", page.alias("page")
            )

        market = build_feed_requests(
            MARKET, self.landing.raw_quotes.read(span), col("total_extract") > 0, pages
        )
        rates = build_feed_requests(
            RATE, self.landing.raw_rates.read(span), is_supported_pair(), lit(1)
        )
        responses = self.landing.responses.read(span)
        last_attempts = responses.groupBy("feed", "run_id").agg(
            F.max("attempt").alias("tried")
        )
        requests = market.union(rates).join(last_attempts, ["feed", "run_id"], "left")
        return requests.withColumn("attempt", zeroifnull("tried") + 1).drop("tried")

    def _land_recorded(self) -> None:
        response_log = self.landing.responses
        if not response_log.note("unlanded"):
            return
        last_processed_id, *run_bounds = response_log.note("unlanded")
        pending = response_log.read(RunRange(*run_bounds)).filter(
            col("response_id") > last_processed_id
        )
        pages, rates = (pending.filter(col("feed") == feed) for feed in (MARKET, RATE))
        run_concurrently(
            response_log.spark,
            lambda: land_market_pages(self.landing, pages),
            lambda: land_rate_responses(self.landing, rates),
        )
        response_log.publish(unlanded=None)


def poll_feeds(
    spark: SparkSession, data_dir: str, location: str | None = None, attempts: int = 2
) -> DataFrame:
    """Poll both feeds for every run, logging each response and skipping data already landed.

    The feeds replay the stored responses. Returns every request logged in the landing area at
    ``location``, with its outcome.
    """
    runs, quotes, rates = read_inputs(
        spark, data_dir, "poll_runs", "market_quotes", "fx_quotes"
    )
    feeds = build_replay_feeds(
        spark, f"{data_dir}/market_pages.parquet", f"{data_dir}/fx_responses.parquet"
    )
    poller = Poller(
        LandingArea(spark, location),
        feeds,
        landed_elsewhere={MARKET: quotes, RATE: rates},
    )
    for _ in range(attempts):
        poller.poll(runs)
    responses = with_outcome(
        poller.landing.responses.read(), lone_object=col("feed") == RATE
    )
    body_bytes = octet_length("body").cast("long")
    return responses.select(
        *_REQUEST_KEYS,
        "status",
        body_bytes.alias("body_bytes"),
        is_usable().alias("usable"),
    )
