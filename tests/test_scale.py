"""Check query plans for scalability problems that results and timings on small data cannot reveal."""

import re
from pathlib import PurePosixPath

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, spark_partition_id

from quoteloom.analytics import (
    board,
    currency,
    market,
    moves,
    prices,
    risk,
    smoothing,
    snapshots,
    trailing,
)
from quoteloom.operators import joins
from quoteloom.operators.joins import join_by_day, join_aggregate
from quoteloom.plans.facts import (
    derive_price_columns,
    build_quote_facts,
    rebuild_quote_history,
)
from quoteloom.plans.staging import read_staged, build_staging_rows
from quoteloom.quality import quotes
from quoteloom.schemas import CLEANED_QUOTES, LATEST_QUOTES, conform_to_schema
from quoteloom.session import (
    CHECKPOINT_DIR_SETTING,
    truncate_lineage,
    new_scratch_path,
    get_checkpoint_dir,
)
from tests.support import at, collect_column, create_df, settings

TICK_JOBS = [
    moves.anchored_price_swings,
    moves.record_price_breaks,
    smoothing.smoothed_prices,
    prices.time_weighted_prices,
    trailing.trailing_day_price_range,
    quotes.check_reported_day_change,
    quotes.frozen_quote_spells,
    quotes.isolated_price_spikes,
    quotes.quote_arrival_audit,
    quotes.supply_jumps,
    risk.max_drawdowns,
]


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("job", TICK_JOBS, ids=lambda job: job.__name__)
def test_quotes_are_scanned_once_and_never_windowed_by_asset_alone(
    spark, awkward_dir, job
):
    plan = get_final_plan(job(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "image" not in plan
    assert not re.search(
        r"windowspecdefinition\(id#\d+, (last_updated|run_id|at)#\w+ (ASC|DESC)", plan
    )


@pytest.mark.parametrize(
    "job",
    [board.market_board, currency.convert_at_nearest_rate, market.return_correlations],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(spark, awkward_dir, job):
    plan = get_final_plan(job(spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_price_conversion_does_not_shuffle_quotes(spark, awkward_dir):
    assert "Exchange" not in get_final_plan(
        currency.convert_at_nearest_rate(spark, awkward_dir)
    )


def test_join_by_day_splits_only_skewed_days_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 200)
    day_expr = "CASE WHEN id < 600 THEN 9 ELSE nullif(id % 5 - 2, 1) END"
    df = spark.range(1000).selectExpr(
        "id", f"{day_expr} AS day", f"timestamp_seconds(86400 * {day_expr} + id) AS at"
    )
    joined_df = join_by_day(
        df, df.filter("id % 2 = 0").selectExpr("id", "at", "-id AS other"), ["id"], "at"
    )
    assert joined_df.columns == ["id", "day", "at", "other"]
    assert sorted(joined_df.select("id", "other").collect()) == [
        (even_id, -even_id) for even_id in range(0, 1000, 2)
    ]
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("day")
        .agg(count_distinct("task"))
    )
    assert dict(partition_counts_df.collect()) == {
        -2: 1,
        -1: 1,
        0: 1,
        None: 1,
        2: 1,
        9: 3,
    }


def test_wide_fact_rows_are_shuffled_once_and_written_as_one_file_per_day(
    spark, awkward_dir
):
    plan = get_final_plan(build_quote_facts(*read_staged(spark, awkward_dir)))
    plan_above_wide_scan = plan[: plan.index("FileScan")]
    assert re.findall(r" Exchange (\w+)", plan_above_wide_scan) == [
        "shufflepartitionidpassthrough"
    ]
    partition_dirs = [
        PurePosixPath(file).parent
        for file in rebuild_quote_history(spark, awkward_dir).inputFiles()
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1


@pytest.mark.parametrize("rated_runs, shuffled", [(3, False), (17, False), (10, True)])
def test_staging_shuffles_only_if_matched_and_unmatched_runs_exceed_broadcast_threshold(
    spark, monkeypatch, rated_runs, shuffled
):
    monkeypatch.setattr("quoteloom.runs.BROADCAST_RUNS", 5)
    quotes_df = spark.range(42).selectExpr(
        "id AS quote_id", "nullif(id % 21, 20) AS run_id"
    )
    rates_df = spark.range(rated_runs).toDF("run_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        staged_df = build_staging_rows(
            conform_to_schema(quotes_df, CLEANED_QUOTES), rates_df
        )
        plan = get_final_plan(staged_df)
    assert ("Exchange" in plan[: plan.index("Range (0, 42")]) == shuffled
    assert sorted(collect_column(staged_df.select("quote_id"))) == [
        i for i in range(42) if i % 21 < rated_runs
    ]


def test_quote_deduplication_and_pricing_share_one_shuffle(spark, awkward_dir):
    history_df = create_df(
        spark, LATEST_QUOTES, [{"id": "a", "load_date": at()}, {"load_date": at()}]
    )
    plan = get_final_plan(
        derive_price_columns(*read_staged(spark, awkward_dir), history=history_df)
    )
    # Quote rows are shuffled at the highest-numbered block level; the other levels hold aggregates.
    levels = re.findall(
        r"- Exchange hashpartitioning\(id#\d+, _block(\d).*REPARTITION_BY_COL", plan
    )
    assert levels.count(max(levels)) == 1
    assert not re.search(r"Exchange hashpartitioning\(run_id#\w+, id#", plan)


def test_top_assets_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(snapshots.top_assets_by_market_cap(spark, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_key_is_split_when_aggregate_is_too_large_to_broadcast(spark, how):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        },
    ):
        joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"], how)
        assert "skew=true" in get_final_plan(joined_df)


def test_checkpoints_and_scratch_tables_use_shared_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    assert new_scratch_path(spark, "work").startswith(shared_dir)
    assert truncate_lineage(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(spark)
