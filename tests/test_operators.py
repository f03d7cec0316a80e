"""Test the skew-safe operators against naive single-task reference implementations."""

import random
import statistics
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lag, lead, struct

from quoteloom.analytics.smoothing import with_smoothed_price
from quoteloom.operators import nearest, swings
from quoteloom.operators.components import connected_components
from quoteloom.operators.correlation import CorrelationSearch
from quoteloom.operators.ranking import exact_median, with_row_number
from quoteloom.operators.search import MinTree
from quoteloom.operators.series import Series, running_max, running_min, running_sum
from quoteloom.operators.swings import detect_price_swings
from quoteloom.runs import RunRange
from tests import plain_rules as plain
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    group_rows,
    collect_rows,
    settings,
)

TICK_SCHEMA = "id string, last_updated timestamp_ntz, price double"


@pytest.fixture(autouse=True)
def many_small_pieces(spark):
    """Disable partition coalescing and shrink Arrow batches to exercise partition and batch boundaries."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, conf):
        yield


@pytest.mark.parametrize("steps", [(1, 2), (1, 2**20, 2**45)], ids=["dense", "sparse"])
def test_series_matches_window_functions(spark, steps):
    rng, run_id, rows = random.Random(1), -(2**46), []
    for _ in range(1500):
        run_id += rng.choice(steps)
        asset = rng.choice("aaaabc")
        value = rng.choice([None, rng.randint(0, 999)])
        rows.append((asset, run_id, value, rng.random() < 0.2))
    df = create_df(spark, "id string, run_id long, value long, flag boolean", rows)
    series = Series.by_run(["id"], RunRange.of(df))
    window = Window.partitionBy("id").orderBy("run_id")

    running_aggs = {
        "high": running_max("value"),
        "low": running_min("value"),
        "sum": running_sum("value"),
    }
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    window_exprs = {
        name: agg.aggregate("value").over(preceding_window)
        for name, agg in running_aggs.items()
    }
    assert_rows_equal(
        series.with_earlier(df, **running_aggs),
        collect_rows(df.withColumns(window_exprs)),
    )

    row_struct = struct("run_id", "value", "flag")
    expected_df = df.withColumns(
        {
            "previous": lag(row_struct).over(window),
            "next": lead(row_struct).over(window),
        }
    )
    assert set(series.with_neighbours(df).collect()) == set(expected_df.collect())

    flagged_df = df.withColumn("changed", col("flag") != lag("flag").over(window))
    expected_df = flagged_df.withColumn("streak", 1 + count_if("changed").over(window))
    assert_rows_equal(series.with_streak(df, "flag"), collect_rows(expected_df))


def test_row_number_and_median_with_skewed_key(spark):
    rng = random.Random(2)
    rows = [
        {"key": rng.choice("aaaaab"), "id": n, "value": float(rng.randint(0, 900))}
        for n in range(999)
    ]
    rows += [{"key": "c", "id": 0, "value": 1.0}, {"key": "c", "id": 1, "value": 2.0}]
    df = create_df(spark, "key string, id long, value double", rows)
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(desc("value"), "id")
    )
    assert_rows_equal(
        with_row_number(df, ["key"], desc("value"), "id"),
        collect_rows(df.withColumn("place", row_number)),
    )
    medians = [
        {
            "key": key,
            "size": len(group),
            "median": statistics.median(row["value"] for row in group),
        }
        for key, group in group_rows(rows, "key").items()
    ]
    assert_rows_equal(exact_median(df, ["key"], "value"), medians)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 64, 101])
def test_min_tree_finds_first_value_at_or_below_limit(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 50, size)
    starts = rng.integers(0, size + 1, 500)
    limits = rng.integers(-1, 20, 500)
    expected = [
        next(
            (position for position in range(start, size) if values[position] <= limit),
            size,
        )
        for start, limit in zip(starts, limits)
    ]
    assert MinTree(values).first_at_most(starts, limits).tolist() == expected


@pytest.mark.parametrize("known_by", [None, "run_id"])
@pytest.mark.parametrize("broadcast_marks", [1000, 0], ids=["broadcast", "partitioned"])
def test_join_nearest_matches_brute_force(
    spark, monkeypatch, known_by, broadcast_marks
):
    monkeypatch.setattr(nearest, "PROBES_PER_TASK", 20)
    rng = random.Random(3)
    minutes = rng.sample(range(0, 300, 2), 50) + rng.sample(range(300, 9000, 2), 40)
    rates = [
        {"run_id": rng.randint(5, 40), "set_at": at(minutes=m), "rate": m}
        for m in minutes
    ]
    events = [
        {
            "number": number,
            "run_id": rng.randint(0, 45),
            "time": rng.choice([None, *timestamps]),
        }
        for number in range(600)
        for timestamps in [
            [at(minutes=rng.randint(0, 300)), at(minutes=rng.randint(-500, 9500))] * 5
        ]
    ]

    def find_nearest_rate(event: dict) -> dict:
        candidates = [
            rate for rate in rates if not known_by or rate["run_id"] <= event["run_id"]
        ]
        event_time = event["time"] or datetime.max
        no_match = {"set_at": None, "rate": None}
        return min(
            candidates,
            key=lambda rate: (abs(rate["set_at"] - event_time), rate["set_at"]),
            default=no_match,
        )

    joined_df = nearest.join_nearest(
        create_df(spark, "number long, run_id long, time timestamp_ntz", events),
        create_df(spark, "run_id long, set_at timestamp_ntz, rate long", rates),
        "time",
        "set_at",
        known_by,
        broadcast_marks,
    )
    assert_rows_equal(joined_df, [find_nearest_rate(event) | event for event in events])


def test_connected_components_handles_chain_and_star_graphs(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 200)
    chain, star = nodes[:120], nodes[120:]
    edges = list(zip(chain, chain[1:])) + [(star[0], leaf) for leaf in star] * 2
    expected = [
        {"node": node, "root": min(component)}
        for component in (chain, star)
        for node in component
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def series_with_gaps(rng) -> tuple[dict, dict]:
    sectors = rng.normal(size=(3, 24))
    series = {f"asset {n}": sectors[n % 3] + rng.normal(0, 0.35, 24) for n in range(40)}
    series |= {
        "offset": 1e7 + sectors[0],
        "constant": np.full(24, 0.1),
        "once": np.r_[np.full(23, 0.1), 9.0],
    }
    return series, {name: rng.random(24) < 0.82 for name in series}


def series_of_three_eras(rng) -> tuple[dict, dict]:
    """Generate series over three date ranges, two overlapping. Every other sector has identical series."""
    sectors = rng.normal(size=(4, 60))
    days = np.arange(60)
    series = {
        f"asset {n}": sectors[n % 4] + n % 2 * rng.normal(0, 0.3, 60)
        for n in range(120)
    }
    period_masks = days < 20, (days >= 20) & (days < 40), days >= 26
    return series, {name: period_masks[n % 3] for n, name in enumerate(series)}


@pytest.mark.parametrize(
    "market, most_tiles", [(series_with_gaps, 45), (series_of_three_eras, 300 // 2)]
)
def test_tiled_correlation_search_matches_brute_force(spark, market, most_tiles):
    series, observed = market(np.random.default_rng(5))
    rows = [
        (name, date(2025, 1, 1) + timedelta(days=int(day)), float(values[day]))
        for name, values in series.items()
        for day in np.flatnonzero(observed[name])
    ]
    pairs, groups = [], {name: {name} for name in series}
    for a, b in combinations(sorted(series), 2):
        x, y = (series[name][observed[a] & observed[b]] for name in (a, b))
        if (
            len(x) >= 14
            and np.ptp(x)
            and np.ptp(y)
            and (correlation := np.corrcoef(x, y)[0, 1]) >= 0.9
        ):
            pairs.append(
                {
                    "id_a": a,
                    "id_b": b,
                    "shared_days": len(x),
                    "correlation": correlation,
                }
            )
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    endpoints = [pair[id_col] for pair in pairs for id_col in ("id_a", "id_b")]
    members = [
        {
            "id": name,
            "group_id": min(group),
            "group_size": len(group),
            "links": endpoints.count(name),
        }
        for name, group in groups.items()
        if name in endpoints
    ]
    df = create_df(spark, "id string, day date, value double", rows)
    search = CorrelationSearch(ids_per_block=5)
    assert len(pairs) > 50
    assert (
        search.tiles(search.vectors(df)).select("row", "column").distinct().count()
        <= most_tiles
    )
    assert_rows_equal(search.pairs(df), pairs)
    assert_rows_equal(search.groups(df), members)


def make_dense_ticks() -> list[dict]:
    """Generate many ticks per hour, with gaps of up to a year, for a low- and a high-volatility asset."""
    rng, ticks = random.Random(6), []
    for asset, max_return in (("calm", 0.01), ("wild", 0.08)):
        seconds, price = 0, 100.0
        for _ in range(2500):
            seconds += rng.choices(
                [1, 60, 3600, 150_000, 30_000_000], [300, 600, 30, 10, 1]
            )[0]
            price *= 1 + rng.uniform(-max_return, max_return)
            ticks.append(
                {"id": asset, "last_updated": at(seconds=seconds), "price": price}
            )
    edge_prices = [100.0, 105.0, 0.95 * 105.0, 1e30, 1e-30, 1e-30]
    return ticks + [
        {"id": "edge", "last_updated": at(days=3 * n), "price": p}
        for n, p in enumerate(edge_prices)
    ]


def test_swings_match_reference_on_dense_series(spark):
    ticks = make_dense_ticks()
    assert_rows_equal(
        detect_price_swings(create_df(spark, TICK_SCHEMA, ticks)), plain.swings(ticks)
    )


def test_smoothing_matches_reference_on_dense_series(spark):
    ticks = make_dense_ticks()
    assert_rows_equal(
        with_smoothed_price(create_df(spark, TICK_SCHEMA, ticks)),
        plain.smooth_prices(ticks),
    )


def test_per_asset_pass_reads_only_monthly_running_extrema(spark, monkeypatch):
    level_inputs, original_fn = [], swings._taken
    monkeypatch.setattr(
        swings,
        "_taken",
        lambda *args: level_inputs.append(args[0]) or original_fn(*args),
    )
    prices = np.exp(np.random.default_rng(7).normal(0, 0.01, 8000).cumsum())
    ticks = [
        {"id": "hot", "last_updated": at(minutes=10 * n), "price": p}
        for n, p in enumerate(prices)
    ]
    assert_rows_equal(
        detect_price_swings(create_df(spark, TICK_SCHEMA, ticks)), plain.swings(ticks)
    )
    assert level_inputs[-1].count() < 0.06 * len(ticks)


def test_smoothing_preserves_constant_price_exactly(spark):
    ticks = [
        {"id": "peg", "last_updated": at(minutes=7 * n), "price": 1.0}
        for n in range(200)
    ]
    assert {
        row["smoothed_price"]
        for row in collect_rows(
            with_smoothed_price(create_df(spark, TICK_SCHEMA, ticks))
        )
    } == {1.0}
