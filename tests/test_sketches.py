"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter
from datetime import timedelta

from quoteloom.analytics import sketches
from tests.support import group_rows, collect_rows, run_duckdb_query


def assert_quantile(
    estimate: float, sorted_values: list[float], quantile: float, rank_error: float
) -> None:
    lower_bound = sorted_values[
        max(math.floor((quantile - rank_error) * len(sorted_values)), 1) - 1
    ]
    upper_bound = sorted_values[
        min(math.ceil((quantile + rank_error) * len(sorted_values)), len(sorted_values))
        - 1
    ]
    assert lower_bound <= estimate <= upper_bound


def test_move_quantiles(spark, data_dir):
    exact_moves = {
        (row["day"], row["ranking"]): row["sorted"]
        for row in run_duckdb_query(data_dir, "sorted_moves")
    }
    rows = collect_rows(sketches.approx_move_quantiles(spark, data_dir))
    assert len(rows) == len(exact_moves)
    for row in rows:
        sorted_moves = exact_moves[row["day"], row["ranking"]]
        assert row["moves"] == len(sorted_moves)
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}"], sorted_moves, percentile / 100, 0.005
            )


def test_quote_ages(spark, data_dir):
    ages = [
        {
            "hour": run_ts.replace(minute=0, second=0, microsecond=0),
            "age": (run_ts - quote_ts).total_seconds(),
        }
        for quote in run_duckdb_query(data_dir, "dated_quotes")
        for run_ts, quote_ts in [(quote["run_ts"], quote["last_updated"])]
        if quote_ts
    ]
    exact_ages = {
        hour: sorted(row["age"] for row in rows)
        for hour, rows in group_rows(ages, "hour").items()
    }
    rows = collect_rows(sketches.approx_quote_age(spark, data_dir))
    assert len(rows) == len(exact_ages)
    for row in rows:
        sorted_ages = exact_ages[row["hour_start"]]
        assert (row["quotes"], row["overdue"]) == (
            len(sorted_ages),
            sum(age > 600 for age in sorted_ages),
        )
        for percentile in (50, 95):
            assert_quantile(
                row[f"p{percentile}_age"], sorted_ages, percentile / 100, 0.01
            )


def test_feed_coverage(spark, data_dir):
    quotes = [
        (quote["run_ts"].date(), quote["id"], quote["last_updated"])
        for quote in run_duckdb_query(data_dir, "dated_quotes")
        if quote["id"] is not None and quote["last_updated"]
    ]
    rows = collect_rows(sketches.approx_feed_coverage(spark, data_dir))
    assert {row["day"]: row["quote_rows"] for row in rows} == Counter(
        day for day, _, _ in quotes
    )
    for row in rows:
        for suffix, lookback_days in (("", 0), ("_7d", 6)):
            quote_keys = {
                quote[1:]
                for quote in quotes
                if row["day"] - timedelta(lookback_days) <= quote[0] <= row["day"]
            }
            for metric, count in (
                ("assets", len({asset_id for asset_id, _ in quote_keys})),
                ("quotes", len(quote_keys)),
            ):
                assert abs(row[metric + suffix] - count) <= max(2, 0.05 * count)


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    quotes_df = spark.range(100_000).selectExpr(
        "string(id) AS id",
        "timestamp_ntz'2025-01-01' AS run_ts",
        "'2025-01-01T00:00:00Z' AS last_updated",
    )
    baseline = sketches.estimate_feed_coverage(quotes_df).first()
    with_duplicates = sketches.estimate_feed_coverage(
        quotes_df.union(quotes_df).repartition(3)
    ).first()
    assert abs(baseline.assets - 100_000) <= 5000
    assert baseline[2:] == with_duplicates[2:]


def test_frequent_movers(spark, data_dir):
    hits = Counter(
        quote["id"]
        for quote in run_duckdb_query(data_dir, "dated_quotes")
        if quote["id"] is not None
        and 5 <= abs(quote["price_change_percentage_24h"] or 0) < math.inf
    )
    rows = collect_rows(sketches.approx_frequent_movers(spark, data_dir))
    assert {
        asset_id for asset_id in hits if hits[asset_id] >= 0.005 * hits.total()
    } <= {row["id"] for row in rows}
    for row in rows:
        assert (
            row["total_hits"] == hits.total()
            and hits[row["id"]] >= 0.004 * hits.total()
        )
        assert abs(row["hits"] - hits[row["id"]]) <= 0.001 * hits.total()


def test_frequent_movers_when_cardinality_exceeds_sketch_capacity(spark):
    quotes_df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 400 = 1 THEN 'seldom' ELSE string(id) END AS id",
        "-5D AS price_change_percentage_24h",
        "timestamp_seconds(id) AS run_ts",
    )
    ((asset_id, hits, total_hits),) = sketches.estimate_frequent_movers(
        quotes_df
    ).collect()
    assert (asset_id, total_hits) == ("often", 300_000) and abs(hits - 1500) <= 300
