import math

import numpy as np
import pytest

from quoteloom.llm.graph import Graph
from quoteloom.llm.neighbours import build_index, nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, group_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def collect_neighbours(index, queries, **options) -> dict[int, list[tuple]]:
    rows = sorted(
        collect_rows(nearest_neighbours(index, queries, **options)),
        key=lambda row: row["rank"],
    )
    rows_by_query = group_rows(rows, "query_id")
    assert all(
        [row["rank"] for row in group] == list(range(1, len(group) + 1))
        for group in rows_by_query.values()
    )
    return {
        query_id: [(row["score"], row["vec_id"]) for row in group]
        for query_id, group in rows_by_query.items()
    }


@pytest.mark.parametrize(
    "relaxation, expected", [(1.0, [1, 3, 5, 5]), (1.2, [1, 3, 4, 5])]
)
def test_pruning_keeps_diverse_edges_and_relaxation_keeps_long_edges(
    relaxation, expected
):
    graph = Graph(np.array([[0.0], [1.0], [1.5], [-2.0], [20.0]]), np.full((5, 4), 5))
    assert graph.prune(
        np.array([0]), np.array([[4, 3, 2, 1, 1, 5]]), relaxation
    ).tolist() == [expected]


def test_recall_across_shards_with_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4500, 32))
    points[1::9] = points[1] + rng.normal(0, 0.01, (500, 32))
    points[::3] = points[0]
    points = points.astype(np.float32).astype(float)
    vectors = create_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    index = build_index(vectors, shard_rows=1500)
    assert sorted(vec_id for row in index.collect() for vec_id in row.vec_ids) == list(
        range(4500)
    )
    results = collect_neighbours(
        index, vectors.filter("vec_id % 20 = 0"), beam=64, block_rows=100
    )
    hits = 0
    for query_id, neighbours in results.items():
        distances = np.linalg.norm(points - points[query_id], axis=1)
        exact_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        ids = [vec_id for _, vec_id in neighbours]
        assert neighbours == sorted(neighbours) and [
            score for score, _ in neighbours
        ] == pytest.approx(distances[ids])
        assert query_id % 3 or ids == exact_ids
        hits += len(set(ids) & set(exact_ids))
    assert len(results) == 225 and hits >= 0.97 * 2250


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    valid = [
        (1, [1, 0]),
        (5, [2, 0]),
        (5, [2, 0]),
        (3, [1, 1]),
        (4, [9, 0]),
        (4, [4, 0]),
        (6, [3e38, 0]),
    ]
    invalid = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, -math.inf], [1, 0, 0]]
    vectors = with_conflicting_columns(
        create_df(
            spark, VECTORS_SCHEMA, [*valid, *enumerate(invalid, 10), (None, [1, 0])]
        )
    )
    results = collect_neighbours(build_index(vectors, shard_rows=3), vectors)
    assert sorted(results) == [1, 3, 4, 5, 6]
    assert results[1] == [(1.0, 3), (1.0, 5), (3.0, 4), (pytest.approx(3e38), 6)]


def test_handles_empty_input(spark):
    vectors = create_df(spark, VECTORS_SCHEMA, [])
    assert collect_neighbours(build_index(vectors), vectors) == {}
