"""Approximate nearest neighbours by Euclidean distance, with one proximity graph per shard.

Inputs are DataFrames with an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
Rows are skipped if the id is null, or the vector is null, zero or contains a null or non-finite
component. Vectors are only compared with those of the same dimension.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from quoteloom.llm.graph import Graph
from quoteloom.llm.workspace import stored
from quoteloom.operators.ranking import top_n_per_group

_NODE_SCHEMA = "dimension int, shard int, node long, vec_ids array<long>, vector array<double>, edges array<int>"
_SEARCH_RESULT_TYPE = pa.struct(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam: int = 64,
    relaxation: float = 1.2,
) -> DataFrame:
    """Build a reusable index of all valid vectors, materialized as a table of graph nodes.

    Distinct rows are hash-partitioned into shards of about ``shard_rows``, which avoids skew from clusters,
    duplicates or repeated ids. Identical vectors in a shard share a node. Larger shards make searches cheaper.
    """

    def build_graph(key: tuple, rows: pa.Table) -> pa.Table:
        unique_vectors, inverse_indices = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        ids_by_vector = [set() for _ in unique_vectors]
        for vector_idx, vec_id in zip(
            inverse_indices.ravel(), rows["vec_id"].to_pylist()
        ):
            ids_by_vector[vector_idx].add(vec_id)
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        graph = Graph.build(unique_vectors[order], degree, beam, relaxation)
        return pa.table(
            {
                "dimension": pa.repeat(key[0], len(order)),
                "shard": pa.repeat(key[1], len(order)),
                "node": np.arange(len(order)),
                "vec_ids": [sorted(ids_by_vector[vector_idx]) for vector_idx in order],
                "vector": list(unique_vectors[order]),
                "edges": list(graph.edges.astype(np.int32)),
            }
        )

    valid_vectors = _filter_valid_vectors(vectors)
    n_shards = max(math.ceil(valid_vectors.count() / shard_rows), 1)
    sharded = valid_vectors.distinct().withColumn("shard", _hash_partition_id(n_shards))
    return stored(
        sharded.groupBy("dimension", "shard").applyInArrow(build_graph, _NODE_SCHEMA),
        "graph-index",
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 192,
    block_rows: int = 32768,
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query.

    Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance in
    double precision. Ties go to the smaller id. Each block of about ``block_rows`` queries searches every shard.

    A query's own id is excluded. Repeated ids in the queries or the index are deduplicated, keeping the
    minimum distance. A query with fewer than ``k`` candidates returns them all; an empty index gives no rows.
    """

    def search_graph(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = (
            _search(nodes.sort_by("node"), query_block, k, beam)
            if len(nodes) and len(query_block)
            else []
        )
        return pa.Table.from_struct_array(pa.array(matches, _SEARCH_RESULT_TYPE))

    valid_queries = _filter_valid_vectors(queries)
    n_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    probes = valid_queries.distinct().withColumn("block", _hash_partition_id(n_blocks))
    probes = probes.withColumn("shard", explode(sequence(lit(0), lit(last_shard))))
    graphs = index.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    group_keys = "dimension", "shard", "block"
    cogrouped = graphs.groupBy(*group_keys).cogroup(probes.groupBy(*group_keys))
    matches = cogrouped.applyInArrow(
        search_graph, "query_id long, vec_id long, score double"
    )
    min_distances = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_n_per_group(min_distances, ["query_id"], k, "score", "vec_id")
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _search(nodes: pa.Table, query_block: pa.Table, k: int, beam: int) -> list[tuple]:
    vectors = _to_matrix(nodes["vector"])
    queries = _to_matrix(query_block["vector"])
    ids_by_node = [ids[: k + 1] for ids in nodes["vec_ids"].to_pylist()]
    beams = Graph(vectors, _to_matrix(nodes["edges"])).search(queries, max(beam, k + 1))
    matches = []
    for query_id, query, candidates in zip(
        query_block["vec_id"].to_pylist(), queries, beams
    ):
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1)).tolist()
        ranked = sorted(
            (dist, vec_id)
            for dist, node in zip(distances, candidates)
            for vec_id in ids_by_node[node]
        )
        nearest: dict[int, float] = {}
        for distance, vec_id in ranked:
            if vec_id != query_id and len(nearest) < k:
                nearest.setdefault(vec_id, distance)
        matches += [
            (query_id, vec_id, distance) for vec_id, distance in nearest.items()
        ]
    return matches


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    typed = vectors.select(col("vec_id").cast("long"), vector.alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid = typed.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return valid.withColumn("dimension", size("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), n_partitions).cast("int")


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)
