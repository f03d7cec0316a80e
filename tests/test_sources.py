"""Tests for response classification, parsing, pagination and fetching. All response bodies are synthetic."""

import io
import json
import time
import urllib.error
import urllib.request
from datetime import datetime, timezone

import pytest

from quoteloom.plans import polling
from quoteloom.plans.landing import LandingArea
from quoteloom.schemas import MARKET_PAGES, RUN
from quoteloom.sources.paged import PagedMarketSource
from quoteloom.sources.responses import parse_market_records, with_outcome
from quoteloom.sources.web import FeedSource, fetch, poll
from tests.support import at, collect_column, create_df, read_input_rows, write_tables

EXPECTED_OUTCOME_BY_BODY = {
    '[{"id": "a"}]': "ok",
    ' \n[{"id": 1, "id": 2}, {}]\n': "ok",
    "[ ]": "empty",
    "{}": "empty",
    '{"id": "a"}': "wrong_shape",
    "[{}, null]": "wrong_shape",
    "[[]]": "wrong_shape",
    '"[]"': "wrong_shape",
    "null": "wrong_shape",
    None: "malformed",
    " ": "malformed",
    "[{}] trailing": "malformed",
    "[{}], [{}]": "malformed",
    '[{}], "x"]': "malformed",
    "[{},]": "malformed",
    "[{'id': 'a'}]": "malformed",
    '[{"ath": NaN}]': "malformed",
    '[{"id": "a': "malformed",
}


def page(run_id: int, page_number: int, page_size: int, status: int = 200) -> dict:
    body = json.dumps(
        [{"id": f"{page_number}-{position}"} for position in range(1, page_size + 1)]
    )
    keys = {"run_id": run_id, "run_ts": at(), "response_id": run_id * 10 + page_number}
    return keys | {"page": page_number, "status": status, "body": body}


def test_response_classification_uses_strict_json_parsing(spark):
    pages_df = create_df(
        spark,
        MARKET_PAGES,
        [{"status": 200, "body": body} for body in EXPECTED_OUTCOME_BY_BODY],
    )
    assert (
        dict(with_outcome(pages_df).select("body", "outcome").collect())
        == EXPECTED_OUTCOME_BY_BODY
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    body = '[{"ath": "1.5", "atl": [1], "market_cap": "NaN", "market_cap_rank": 3.0, "id": "\\u00f1"}]'
    records_df = parse_market_records(create_df(spark, MARKET_PAGES, [{"body": body}]))
    record = records_df.select(
        "ath", "atl", "market_cap", "market_cap_rank", "id"
    ).first()
    assert tuple(record) == (None, None, None, 3, "ñ")


def test_paged_source_limits_records_to_asset_count(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, market_pages=[page(1, 1, 260), page(1, 2, 250), page(1, 3, 250)]
    )
    assert PagedMarketSource(spark, input_dir).records().count() == 100
    id_by_position = dict(
        PagedMarketSource(spark, input_dir, asset_count=300)
        .records()
        .select("place", "id")
        .collect()
    )
    assert (
        len(id_by_position),
        id_by_position[250],
        id_by_position[251],
        id_by_position[300],
    ) == (300, "1-250", "2-1", "2-50")


def test_paged_source_reports_rejected_runs_and_failed_pages(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        market_pages=[page(1, 1, 250, status=500), page(1, 2, 1), page(2, 1, 5)],
    )
    runs_df = create_df(
        spark, "run_id long, total_extract int", [(1, 300), (2, 0), (3, None)]
    )
    source = PagedMarketSource(spark, input_dir, runs=runs_df)
    assert collect_column(source.records().select("place")) == [251]
    expected_errors = {
        (1, 1, "http_error"),
        (2, None, "no_assets_asked"),
        (3, None, "no_assets_asked"),
    }
    assert set(map(tuple, source.problems().collect())) == expected_errors


def test_feed_source_requests_all_pages_and_retains_failures(spark, tmp_path):
    (tmp_path / "1-250.json").write_text("[1]")
    spark.dataSource.register(FeedSource)
    url = f"{tmp_path.as_uri()}/{{page}}-{{per_page}}.json"
    responses_df = (
        spark.read.format("quoteloom_feed").options(url=url, asset_count=300).load()
    )
    assert list(map(tuple, responses_df.collect())) == [
        (1, 200, "[1]"),
        (2, None, None),
    ]


def test_requests_are_rate_limited_in_bursts():
    reader = FeedSource({"url": "{page}", "asset_count": "1600"}).reader(None)
    delays = [
        round(request.not_before - time.time()) for request in reader.partitions()
    ]
    assert delays == [0, 0, 0, 0, 0, 65, 65]
    with pytest.raises(ValueError, match="at least 1"):
        FeedSource({"url": "", "asset_count": "0"}).reader(None)


def test_fetch_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "too many", None, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert fetch("https://feed.invalid", 1) == (429, "slow down")


def test_poll_retry_fetches_only_missing_responses_with_new_ids(spark, tmp_path):
    def read_responses(table_name: str) -> list[tuple]:
        return sorted(
            (row["response_id"], row["body"])
            for row in read_input_rows(output_dir, table_name)
        )

    output_dir = f"{tmp_path}/data"
    urls = [f"{tmp_path.as_uri()}/{name}" for name in ("page{page}", "rate")]
    for attempt in range(3):
        (tmp_path / "rate").write_text(f'{{"venta": {attempt}}}')
        poll(spark, output_dir, *urls, started=datetime.fromtimestamp(1, timezone.utc))
        (tmp_path / "page1").write_text(f'[{{"id": "{attempt}"}}]')
    assert read_responses("market_pages") == [
        (100_001, None),
        (100_002, '[{"id": "0"}]'),
    ]
    poll(spark, output_dir, *urls, pair=("EUR", "ARS"))
    assert read_responses("fx_responses") == [(100_001, '{"venta": 0}')]
    assert sorted(
        run["source_currency"] for run in read_input_rows(output_dir, "poll_runs")
    ) == ["EUR", "USD"]


def test_responses_recorded_before_crash_are_landed_without_refetching(
    spark, tmp_path, monkeypatch
):
    retried_pages = [page(2, 1, 3, status=500), page(2, 1, 3) | {"response_id": 99}]
    input_dir = write_tables(
        tmp_path,
        market_pages=[page(1, 1, 2), *retried_pages],
        fx_responses=[page(1, 1, 1)],
    )
    feeds = polling.build_replay_feeds(
        spark, f"{input_dir}/market_pages.parquet", f"{input_dir}/fx_responses.parquet"
    )
    landing = LandingArea(spark)
    runs_df = create_df(spark, RUN, [(1, at()), (2, at())])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(polling, "land_market_pages", None)
        polling.Poller(landing, feeds).poll(runs_df)
    assert polling.Poller(landing, feeds).poll(runs_df) == 2
    assert polling.Poller(landing, feeds, pair=("usd", "ARS")).poll(runs_df) == 0
    assert sorted(collect_column(landing.responses.read().select("response_id"))) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert sorted(collect_column(landing.raw_quotes.read())) == [1, 1, 2, 2, 2]
    assert collect_column(landing.raw_rates.read()) == [1]
