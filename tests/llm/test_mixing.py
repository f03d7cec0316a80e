import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from quoteloom.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from quoteloom.llm.numbering import with_group_index
from tests.llm.support import (
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    passed_through,
)
from tests.support import assert_rows_equal, group_rows, collect_rows, settings


def make_skewed_rows() -> list[tuple]:
    """Return rows with a dominant source, tiny sources that hit their cap, and names that test code point order."""
    rng = random.Random(1)
    sources = ["hot"] * 30 + ["Z", "a"] * 9 + ["é", "～", "\U0001f600", None]
    return [
        (doc_id, "w " * rng.randint(0, 300), None, rng.choice(sources))
        for doc_id in range(1500)
    ]


def compute_expected_allocation(sizes: dict, volume: float) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining = volume * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_group_index_splits_skewed_group_and_duplicate_rows_across_partitions(spark):
    ids_df = spark.range(3000, numPartitions=6)
    df = ids_df.selectExpr("nullif(least(id % 5, 2), 0) AS kind", "id % 2 AS size")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_group_index(df, "place", "kind", "size")
    assert sum("sorted-rows" in file for file in indexed_df.inputFiles()) > 2
    for group in group_rows(collect_rows(indexed_df), "kind").values():
        indices, sizes = zip(*sorted((row["place"], row["size"]) for row in group))
        assert list(indices) == list(range(len(group))) and list(sizes) == sorted(sizes)


@pytest.mark.parametrize("volume", [0.2, 1.5, 3])
def test_each_source_is_within_one_document_of_target_size(spark, volume):
    rows = collect_rows(
        plan_mixture(
            make_edge_case_corpus(spark, make_skewed_rows()),
            MixtureConfig(volume=volume),
        )
    )
    assert len(rows) == 1500 + len(make_edge_case_rows())
    rows_by_source = group_rows(rows, "source")
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in compute_expected_allocation(sizes, volume).items():
        source_rows, expected_copies = rows_by_source[name], target / (sizes[name] or 1)
        (quota,) = {(row["source_size"], row["target"]) for row in source_rows}
        assert quota == pytest.approx((sizes[name], target))
        assert all(
            abs(row["copies"] - expected_copies) < 1 and row["copies"] <= 2
            for row in source_rows
        )
        assert (
            abs(
                sum(row["copies"] for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows)


def test_mixture_matches_plan_regardless_of_partitioning(spark):
    docs = make_edge_case_corpus(spark, make_skewed_rows())
    plan = collect_rows(plan_mixture(docs))
    assert_rows_equal(plan_mixture(docs.repartition(7, length("text"))), plan)
    planned_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    mixed_df = mix_sources(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in passed_through(mixed_df)) == planned_counts


def test_handles_empty_corpus_and_rejects_invalid_weights(spark):
    assert mix_sources(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        MixtureConfig(weights=(1, 0))
