"""Evaluate models on holdout days and on synthetic market data with known structure."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from quoteloom.analytics.ticks import read_closes
from quoteloom.models import forecasts
from quoteloom.models.anomalies import quote_anomaly_scores
from quoteloom.models.factors import compute_first_factor_loadings
from quoteloom.models.regimes import archived_market_phases, market_regimes
from quoteloom.models.segments import FEATURES, asset_behaviour_clusters
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    group_rows,
    read_input_rows,
    format_iso_utc,
    collect_rows,
    run_duckdb_query,
    write_tables,
)

HOLDOUT_START_DATE = date(2025, 1, 21)
MODELS = [
    asset_behaviour_clusters,
    forecasts.large_move_forecast,
    forecasts.next_day_range_forecast,
    quote_anomaly_scores,
    market_regimes,
]


def split_outcomes(data_dir: str, label_col: str) -> tuple[list, list[dict]]:
    """Return the label values for the training days and the labelled rows for the holdout days."""
    closes = {
        (close["id"], close["day"]): close
        for close in run_duckdb_query(data_dir, "closes")
    }
    rows = []
    for (asset, day), close in closes.items():
        if next_close := closes.get((asset, day + timedelta(days=1))):
            rows.append(
                {
                    "id": asset,
                    "day": day,
                    "moved": abs(next_close["price"] / close["price"] - 1) >= 0.05,
                }
            )
            if (
                0
                < (next_close["low_24h"] or 0)
                <= (next_close["high_24h"] or 0)
                < math.inf
            ):
                rows[-1]["actual_range"] = math.log(
                    next_close["high_24h"] / next_close["low_24h"]
                )
    rows = [row for row in rows if label_col in row]
    holdout_rows = [row for row in rows if row["day"] >= HOLDOUT_START_DATE]
    return [
        row[label_col] for row in rows if row["day"] < HOLDOUT_START_DATE
    ], holdout_rows


def test_large_move_forecast_beats_base_rate(spark, sample_dir, tmp_path):
    train_labels, holdout_rows = split_outcomes(sample_dir, "moved")
    forecast_df = forecasts.large_move_forecast(
        spark, sample_dir, model_location=f"{tmp_path}/model"
    )
    assert_rows_equal(forecast_df.drop("probability"), holdout_rows)
    rows = collect_rows(forecast_df)
    moved, probability = (
        np.array([float(row[name]) for row in rows])
        for name in ("moved", "probability")
    )
    assert ((0 <= probability) & (probability <= 1)).all()
    assert np.mean((probability - moved) ** 2) <= 0.97 * np.mean(
        (np.mean(train_labels) - moved) ** 2
    )

    examples_df = forecasts.build_daily_examples(
        read_closes(spark, sample_dir, *forecasts.CLOSE_COLUMNS)
    )
    scored_df = forecasts.with_move_probability(
        examples_df, PipelineModel.load(f"{tmp_path}/model")
    )
    assert_rows_equal(
        scored_df.join(forecast_df, ["id", "day"], "left_semi").select(
            forecast_df.columns
        ),
        rows,
    )


def test_range_forecast_beats_median_baseline(spark, sample_dir):
    train_labels, holdout_rows = split_outcomes(sample_dir, "actual_range")
    forecast_df = forecasts.next_day_range_forecast(spark, sample_dir)
    assert_rows_equal(forecast_df.drop("predicted_range"), holdout_rows)
    actual, predicted = np.array(
        forecast_df.select("actual_range", "predicted_range").collect()
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert (
        np.abs(predicted - actual).mean()
        <= 0.9 * np.abs(np.median(train_labels) - actual).mean()
    )


def test_features_do_not_leak_future_data(spark, awkward_dir):
    closes_df = read_closes(spark, awkward_dir, *forecasts.CLOSE_COLUMNS)
    cutoff_filter = "day <= '2025-01-15'"
    columns = "id", "day", *forecasts.FEATURES
    features_df = (
        forecasts.build_daily_examples(closes_df).filter(cutoff_filter).select(*columns)
    )
    assert_rows_equal(
        features_df,
        collect_rows(forecasts.build_daily_examples(closes_df.filter(cutoff_filter))),
    )


def test_segments_explain_at_least_half_of_variance(spark, sample_dir, tmp_path):
    segments_df = asset_behaviour_clusters(spark, sample_dir, f"{tmp_path}/model")
    rows = collect_rows(segments_df)
    assert_rows_equal(
        segments_df.drop("segment"), run_duckdb_query(sample_dir, "asset_profiles")
    )
    labels = [row["segment"] for row in rows]
    points = np.array([[row[name] for name in FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = [points[np.equal(labels, label)] for label in set(labels)]
    assert set(labels) <= set(range(5))
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= (points**2).sum() / 2
    )

    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(
        segments_df.drop("segment")
    )
    assert_rows_equal(scored_df.select(segments_df.columns), rows)


def is_volatile_hour(hour: int) -> bool:
    return hour % 100 >= 70


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write synthetic quotes with volatile periods; every 500th has a 10x price, market cap or supply."""
    rng, quotes = random.Random(1), []
    for asset in range(20):
        price = 10.0
        volatility = rng.uniform(0.001, 0.006)
        for hour in range(300):
            price *= math.exp(
                rng.gauss(0, volatility * (3 if is_volatile_hour(hour) else 1))
            )
            quote = {
                "quote_id": len(quotes),
                "run_id": hour,
                "run_ts": at(hours=hour),
                "id": str(asset),
                "last_updated": format_iso_utc(at(hours=hour)),
                "current_price": price,
                "circulating_supply": 1e6,
                "market_cap": price * 1e6,
                "total_volume": rng.lognormvariate(0, 0.2)
                * (2 if is_volatile_hour(hour) else 1),
            }
            if quote["quote_id"] % 500 == 7:
                quote[
                    rng.choice(["current_price", "market_cap", "circulating_supply"])
                ] *= 10
            quotes.append(quote)
    return write_tables(tmp_path_factory.mktemp("planted"), market_quotes=quotes)


def test_injected_anomalies_score_highest(spark, planted_dir):
    rows = sorted(
        collect_rows(quote_anomaly_scores(spark, planted_dir)),
        key=lambda row: -row["anomaly_score"],
    )
    assert {row["quote_id"] for row in rows[:12]} == set(range(7, 6000, 500))
    assert 12 <= sum(row["is_anomaly"] for row in rows) <= 20


def test_synthetic_regimes_are_detected(spark, planted_dir):
    regimes = dict(
        market_regimes(spark, planted_dir).select("hour_start", "regime").collect()
    )
    num_correct = sum(
        (regimes[at(hours=hour)] == "turbulent") == is_volatile_hour(hour)
        for hour in range(300)
    )
    assert len(regimes) == 300 and num_correct >= 280


def test_constant_volatility_is_classified_as_calm(spark, tmp_path):
    prices = np.exp(np.random.default_rng(2).normal(0, 0.004, (300, 20)).cumsum(axis=0))
    quotes = [
        {
            "quote_id": hour,
            "id": str(asset),
            "last_updated": format_iso_utc(at(hours=hour)),
            "current_price": price,
        }
        for (hour, asset), price in np.ndenumerate(prices)
    ]
    regimes_df = market_regimes(spark, write_tables(tmp_path, market_quotes=quotes))
    assert dict(regimes_df.groupBy("regime").count().collect()) == {"calm": 300}


def test_archive_has_long_turbulent_phases_with_larger_moves(spark, sample_dir):
    phases = sorted(
        collect_rows(archived_market_phases(spark, sample_dir)),
        key=lambda row: row["phase"],
    )
    assert all(
        previous["regime"] != current["regime"]
        for previous, current in zip(phases, phases[1:])
    )
    long_phases = group_rows(
        [phase for phase in phases if phase["hours"] >= 24], "regime"
    )
    assert (
        sum(
            phase["hours"]
            for regime_phases in long_phases.values()
            for phase in regime_phases
        )
        > 600
    )
    calm, turbulent = (
        [phase["move_ratio"] for phase in long_phases[regime]]
        for regime in ("calm", "turbulent")
    )
    assert max(calm) < 1 < min(turbulent) and np.mean(turbulent) > 1.8 * np.mean(calm)


def test_first_factor_matches_svd_for_more_than_5000_days(spark):
    rng = np.random.default_rng(3)
    returns = rng.normal(size=(5200, 1)) * rng.uniform(0.5, 1, 40) + rng.normal(
        size=(5200, 40)
    )
    rows = [
        (str(asset), at(days=day).date(), value)
        for (day, asset), value in np.ndenumerate(returns)
    ]
    _, singular_values, components = np.linalg.svd(
        (returns - returns.mean(0)) / returns.std(0), full_matrices=False
    )
    variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    expected = [
        {"id": str(n), "loading": abs(x), "explained_share": variance_ratio}
        for n, x in enumerate(components[0])
    ]
    assert_rows_equal(
        compute_first_factor_loadings(
            create_df(spark, "id string, day date, day_return double", rows)
        ),
        expected,
    )


def test_every_quote_and_hour_is_scored(spark, data_dir):
    scores = collect_rows(quote_anomaly_scores(spark, data_dir))
    assert (
        len(group_rows(scores, "quote_id"))
        == len(scores)
        == len(read_input_rows(data_dir, "market_quotes"))
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in scores)
    timestamps = (tick["last_updated"] for tick in run_duckdb_query(data_dir, "ticks"))
    hours = {ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps}
    regimes = collect_rows(market_regimes(spark, data_dir))
    assert sorted(row["hour_start"] for row in regimes) == sorted(hours)
    regime_groups = sorted(group_rows(regimes, "regime").items())
    assert [regime for regime, _ in regime_groups] == ["calm", "turbulent"][
        : len(regime_groups)
    ]
    mean_moves = [
        np.mean([row["move_level"] for row in rows]) for _, rows in regime_groups
    ]
    assert mean_moves == sorted(mean_moves)


@pytest.mark.parametrize(
    "days", [(20, 21), (19, 20, 21)], ids=["no_training", "one_example"]
)
@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_handle_minimal_data(spark, tmp_path, model, days):
    numeric_columns = (
        "current_price",
        "market_cap",
        "total_volume",
        *forecasts.CLOSE_COLUMNS,
    )
    quotes = [
        {
            "quote_id": day,
            "run_id": day,
            "run_ts": at(days=day),
            "id": "a",
            "last_updated": format_iso_utc(at(days=day)),
        }
        | dict.fromkeys(numeric_columns, 1.0)
        for day in days
    ]
    assert collect_rows(model(spark, write_tables(tmp_path, market_quotes=quotes)))
