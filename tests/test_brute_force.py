"""Test jobs that have no reference SQL against row-by-row Python implementations."""

import math
from decimal import ROUND_HALF_EVEN

import numpy as np

from quoteloom.analytics.board import large_price_moves
from quoteloom.analytics.moves import anchored_price_swings
from quoteloom.analytics.smoothing import smoothed_prices
from quoteloom.analytics.snapshots import capped_index_weights
from quoteloom.models.factors import market_factor_loadings
from quoteloom.plans.cleaning import format_text_amounts, normalize_text_snapshots
from quoteloom.plans.collect import collect_market_runs
from quoteloom.plans.facts import CHANGE_PERCENTAGE
from quoteloom.plans.loading import summarize_staged_runs
from quoteloom.sinks.csv_export import export_snapshot_csv
from quoteloom.streaming.collection import stream_market_collection
from tests import plain_rules as plain
from tests.support import (
    assert_rows_equal,
    group_rows,
    read_input_rows,
    run_duckdb_query,
)


def compute_expected_facts(data_dir, *stored_tables):
    tables = (
        read_input_rows(data_dir, name)
        for name in ("market_quotes", "fx_quotes", *stored_tables)
    )
    return plain.load_runs_sequentially(*tables)


def test_summary_with_existing_rows_matches_reference(spark, data_dir):
    expected = compute_expected_facts(data_dir, "stored_quotes", "stored_rates")
    assert_rows_equal(summarize_staged_runs(spark, data_dir), expected)


def test_streaming_ingestion_matches_reference(spark, data_dir):
    assert_rows_equal(
        stream_market_collection(spark, data_dir), compute_expected_facts(data_dir)
    )


def test_response_ingestion_matches_reference(spark, data_dir):
    quotes = [
        record | {"quote_id": (record["run_id"], record["page"], record["position"])}
        for record in run_duckdb_query(data_dir, "page_records")
    ]
    rates = run_duckdb_query(data_dir, "rate_records")
    valid_run_ids = {
        run_id
        for run_id, rows in group_rows(rates, "run_id").items()
        if [row["moneda"] for row in rows] == ["USD"]
    }
    asset_attributes = {}
    for quote in sorted(quotes, key=lambda quote: quote["quote_id"]):
        if quote["run_id"] in valid_run_ids:
            asset_attributes.setdefault(
                quote["id"], {"symbol": quote["symbol"], "name": quote["name"]}
            )
    expected = [
        fact | asset_attributes[fact["id"]]
        for fact in plain.load_runs_sequentially(quotes, rates)
    ]
    assert_rows_equal(collect_market_runs(spark, data_dir), expected)


def test_large_price_moves_match_reference(spark, data_dir):
    large_moves = [
        fact
        for fact in compute_expected_facts(data_dir)
        if abs(fact[CHANGE_PERCENTAGE] or 0) >= 5
    ]
    large_moves.sort(
        key=lambda fact: (fact[CHANGE_PERCENTAGE].copy_abs().copy_negate(), fact["id"])
    )
    expected = [
        fact
        | {"place": rank, "direction": "up" if fact[CHANGE_PERCENTAGE] > 0 else "down"}
        for facts in group_rows(large_moves, "run_id").values()
        for rank, fact in enumerate(facts, start=1)
    ]
    assert_rows_equal(large_price_moves(spark, data_dir), expected)


def test_text_snapshot_normalization_matches_reference(spark, data_dir):
    decimal_columns = "current_price", "price_change_24h"
    integer_columns = "market_cap", "total_volume", "circulating_supply"
    expected = []
    for rows in group_rows(read_input_rows(data_dir, "text_quotes"), "run_id").values():
        texts = [
            row[name] for row in rows for name in decimal_columns + integer_columns
        ]
        rejected = any(
            text not in (None, "NaN") and plain.number_in(text) is None
            for text in texts
        )
        for row in rows:
            values = {
                name: None if rejected else plain.number_in(row[name])
                for name in decimal_columns + integer_columns
            }
            row |= {
                name: plain.quantize_or_none(values[name], 18, ROUND_HALF_EVEN)
                for name in decimal_columns
            }
            row |= {
                name: values[name] and plain.whole(float(values[name]))
                for name in integer_columns
            }
            expected.append(row | {"rejected": rejected})
    assert_rows_equal(normalize_text_snapshots(spark, data_dir), expected)


def test_text_amount_formatting_matches_reference(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "text_quotes"):
        for field in ("market_cap", "price_change_24h"):
            value = plain.number_in(row[field])
            label = plain.label(None if value is None else float(value))
            amount = plain.quantize_or_none(value, 2)
            expected.append(
                row
                | {
                    "field": field,
                    "raw_text": row[field],
                    "amount": amount,
                    "label": label,
                }
            )
    assert_rows_equal(format_text_amounts(spark, data_dir), expected)


def test_csv_export_round_trip(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "market_quotes"):
        row |= {
            "export_day": row["run_ts"].date(),
            "roi_times": (row["roi"] or {}).get("times"),
        }
        empty_or_nan_columns = [
            name for name, value in row.items() if value == "" or value != value
        ]
        expected.append(row | dict.fromkeys(empty_or_nan_columns))
    assert_rows_equal(export_snapshot_csv(spark, data_dir), expected)


def test_smoothed_prices_match_reference(spark, data_dir):
    assert_rows_equal(
        smoothed_prices(spark, data_dir),
        plain.smooth_prices(run_duckdb_query(data_dir, "ticks")),
    )


def test_price_swings_match_reference(spark, data_dir):
    assert_rows_equal(
        anchored_price_swings(spark, data_dir),
        plain.swings(run_duckdb_query(data_dir, "ticks")),
    )


def test_capped_weights_match_iterative_redistribution(spark, data_dir):
    expected = []
    for constituents in group_rows(
        run_duckdb_query(data_dir, "scheduled_members"), "run_id"
    ).values():
        if len(constituents) < 10:
            continue
        remaining_market_caps = sorted(
            constituent["market_cap"] for constituent in constituents
        )
        scale_factor = 1 / math.fsum(remaining_market_caps)
        while (
            len(remaining_market_caps) > 1
            and scale_factor * remaining_market_caps[-1] > 0.1 + 1e-15
        ):
            remaining_market_caps.pop()
            scale_factor = (
                1 - 0.1 * (len(constituents) - len(remaining_market_caps))
            ) / math.fsum(remaining_market_caps)
        for constituent in constituents:
            market_cap = constituent["market_cap"]
            weights = {
                "raw_weight": market_cap / constituent["run_cap"],
                "weight": min(0.1, scale_factor * market_cap),
            }
            expected.append(constituent | weights)
    assert_rows_equal(capped_index_weights(spark, data_dir), expected)


def test_factor_loadings_match_svd(spark, data_dir):
    returns = run_duckdb_query(data_dir, "daily_returns")
    days = sorted({row["day"] for row in returns})
    standardized_returns = {}
    for asset_id, rows in group_rows(returns, "id").items():
        values = np.array([row["day_return"] for row in rows])
        if len(values) >= 10 and np.ptp(values) > 0:
            standardized_returns[asset_id] = np.zeros(len(days))
            standardized_returns[asset_id][[days.index(row["day"]) for row in rows]] = (
                values - values.mean()
            ) / values.std()
    expected = []
    if standardized_returns:
        left_vectors, singular_values, _ = np.linalg.svd(
            np.array(list(standardized_returns.values()))
        )
        explained_variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
        loadings = left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())
        expected = [
            {
                "id": asset_id,
                "loading": loading,
                "explained_share": explained_variance_ratio,
            }
            for asset_id, loading in zip(standardized_returns, loadings)
        ]
    assert_rows_equal(market_factor_loadings(spark, data_dir), expected)
