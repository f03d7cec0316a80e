"""Spark data source that fetches the live feeds over HTTP, one task per page."""

import math
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quoteloom.functions.times import SECOND, from_micros
from quoteloom.schemas import SOURCE_CURRENCY, TARGET_CURRENCY, conform_to_schema
from quoteloom.session import configure_session
from quoteloom.sources.inputs import INPUT_SCHEMAS, read_input_or_empty
from quoteloom.sources.paged import DEFAULT_ASSET_COUNT, MAX_PAGE_SIZE
from quoteloom.sources.responses import HTTP_OK, is_usable, with_outcome

# Market feed query string that lists assets in USD by descending market cap.
MARKET_QUERY = (
    "vs_currency=usd&order=market_cap_desc&per_page={per_page}&page={page}"
    "&sparkline=false&price_change_percentage=1h,24h,7d"
)
_RESPONSES_PER_RUN = 100_000


class FeedSource(DataSource):
    """Data source for one poll's responses, including failures: ``spark.read.format("quoteloom_feed")``.

    Options:
        url: URL template with ``{page}`` and ``{per_page}`` placeholders
        asset_count: number of assets to request (default 100)
        timeout: request timeout in seconds (default 30)
        burst, pause: rate limit of ``burst`` requests (default 5) every ``pause`` seconds (default 65)
    """

    @classmethod
    def name(cls) -> str:
        return "quoteloom_feed"

    def schema(self) -> str:
        return "page int, status int, body string"

    def reader(self, schema) -> DataSourceReader:
        return _FeedReader(dict(self.options))


@dataclass
class _Request(InputPartition):
    page: int
    url: str
    not_before: float


class _FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.asset_count = int(options.get("asset_count", DEFAULT_ASSET_COUNT))
        self.timeout = float(options.get("timeout", 30))
        self.burst = int(options.get("burst", 5))
        self.pause = float(options.get("pause", 65))
        if self.asset_count < 1:
            raise ValueError("asset_count must be at least 1")

    def partitions(self) -> list[_Request]:
        page_size = min(self.asset_count, MAX_PAGE_SIZE)
        now = time.time()
        return [
            _Request(
                page,
                self.url.format(page=page, per_page=page_size),
                now + (page - 1) // self.burst * self.pause,
            )
            for page in range(1, math.ceil(self.asset_count / page_size) + 1)
        ]

    def read(self, partition: _Request) -> Iterator[tuple]:
        time.sleep(max(0.0, partition.not_before - time.time()))
        yield partition.page, *fetch(partition.url, self.timeout)


def fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Return the response status and body, or ``(None, None)`` if no response is received."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status or HTTP_OK, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


def poll(
    spark: SparkSession,
    data_dir: str,
    market_url: str,
    rate_url: str,
    asset_count: int = DEFAULT_ASSET_COUNT,
    pair: tuple[str, str] = (SOURCE_CURRENCY, TARGET_CURRENCY),
    run_type: str = "scheduled",
    started: datetime | None = None,
) -> int:
    """Fetch both feeds once, append the run to the input tables and return the run ID.

    The ID is the start time in epoch seconds, so passing the same ``started`` retries a run. A retry skips
    feeds that already have landed data or a usable response, and assigns higher IDs to new responses.
    The rate is fetched only for the supported currency ``pair``. If ``market_url`` has no ``{page}``
    placeholder, ``MARKET_QUERY`` is appended to it.
    """
    configure_session(spark).dataSource.register(FeedSource)
    run_id = int((started or datetime.now(timezone.utc)).timestamp())
    if "{page}" not in market_url:
        market_url += ("&" if "?" in market_url else "?") + MARKET_QUERY

    def read_run_rows(name: str) -> DataFrame:
        return read_input_or_empty(spark, data_dir, name).filter(
            col("run_id") == run_id
        )

    def append_run_rows(name: str, df: DataFrame) -> None:
        run_df = df.withColumns(
            {"run_id": lit(run_id), "run_ts": from_micros(lit(run_id * SECOND))}
        )
        conform_to_schema(run_df, INPUT_SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet", mode="append"
        )

    def fetch_if_missing(
        response_table: str, quote_table: str, url: str, count: int
    ) -> None:
        existing = with_outcome(
            read_run_rows(response_table), lone_object=response_table == "fx_responses"
        )
        last_id, has_usable_response = existing.agg(
            F.max("response_id"), bool_or(is_usable())
        ).first()
        if not has_usable_response and read_run_rows(quote_table).isEmpty():
            responses = (
                spark.read.format(FeedSource.name())
                .options(url=url, asset_count=count)
                .load()
            )
            id_offset = lit(last_id or run_id * _RESPONSES_PER_RUN).cast("long")
            append_run_rows(
                response_table,
                responses.withColumn("response_id", id_offset + col("page")),
            )

    fetch_if_missing("market_pages", "market_quotes", market_url, asset_count)
    if tuple(pair) == (SOURCE_CURRENCY, TARGET_CURRENCY):
        fetch_if_missing("fx_responses", "fx_quotes", rate_url, 1)
    # Write the run record last: until it exists, the run's rate is not landed and none of its data is loaded.
    if read_run_rows("poll_runs").isEmpty():
        names = "run_type", "total_extract", "source_currency", "target_currency"
        option_cols = (
            lit(value).alias(name)
            for name, value in zip(names, (run_type, asset_count, *pair))
        )
        append_run_rows(
            "poll_runs", spark.range(1, numPartitions=1).select(*option_cols)
        )
    return run_id
