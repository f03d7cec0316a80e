"""Near-duplicate clustering with MinHash LSH, Bayesian candidate pruning and exact verification.

Each distinct text is a node, and nodes whose signatures match in a band share an LSH bucket.
Candidates are compared in tiles (pairs of bounded-size blocks), in two passes:

1. Compare each bucket member only with the pivot, the bucket's most central node. This connects
   a large cluster of near duplicates in linear time.
2. In buckets that still span several components, compare all cross-component pairs, so that no
   candidate pair that could merge components is missed.

Signatures are shuffled to all tiles; texts are shuffled only for pairs that pass pruning.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from quoteloom.llm.batches import map_groups, map_rows
from quoteloom.llm.corpus import lookup_join, unique_column_name, text_bytes, text_hash
from quoteloom.llm.minhash import (
    SIGNATURE_TYPE,
    SequentialTest,
    MinHasher,
    SimilarityConfig,
)
from quoteloom.llm.workspace import Workspace, disable_broadcast, stored
from quoteloom.operators.components import connected_components
from quoteloom.operators.joins import join_aggregate, semi_join, anti_join
from quoteloom.operators.ranking import first_per_group

# A long text occupies one extra block slot per this many shingles.
_SHINGLES_PER_SLOT = 16384
# A tile compares block ``low`` of a bucket with block ``high``.
_TILE_KEYS = ("bucket", "band", "low", "high")


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 128,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, with nulls ordered last.
    ``kept`` is true when it equals the row's own id. Identical texts are always connected, except that
    texts without words, including null texts, never match anything.

    Returns one row per input row, including duplicates; empty input gives empty output. Input columns are
    preserved unless they share a name with an output column. Texts are not truncated, and a task holds
    at most about ``2 * block_size`` of them at a time.
    """
    clusters = _cluster_texts(docs, similarity, block_size).withColumn(
        "component_id", col("first.id")
    )
    clustered_docs = lookup_join(docs, text_hash(), clusters.drop("first"))
    component = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return clustered_docs.withColumns(
        {"component_id": component, "kept": component.eqNullSafe(col("doc_id"))}
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 128,
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id`` in each cluster, with its columns unchanged.

    Rows with the same id and text are deduplicated. Ties on id are broken by text hash.
    """
    clusters = _cluster_texts(docs, similarity, block_size)
    key_col = unique_column_name(docs, "text_key")
    first_col = unique_column_name(docs, "first")
    row_key = struct(col("doc_id").alias("id"), text_hash().alias("key"))
    representatives = clusters.select(
        "key", when(col("n_shingles") > 0, col("first")).alias(first_col)
    )
    joined = lookup_join(
        docs.select(row_key.alias(key_col)), col(key_col)["key"], representatives
    )
    keys_to_keep = (
        joined.filter(col(first_col).isNull() | (col(first_col) == col(key_col)))
        .select(key_col)
        .distinct()
    )
    deduplicated = docs.withColumn(key_col, row_key).dropDuplicates([key_col])
    return deduplicated.join(keys_to_keep, key_col, "left_semi").drop(key_col)


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``first`` (the cluster representative's id and key) per distinct text."""
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        nodes = workspace.store(_build_nodes(docs, similarity))
        members = workspace.store(_bucket_members(nodes, similarity))
        texts = first_per_group(
            docs.select(text_hash().alias("key"), text_bytes().alias("text")),
            ["key"],
            "key",
        )
        bucketed_nodes = semi_join(nodes, members, ["node"])
        candidates = workspace.store(
            texts.join(bucketed_nodes, "key").select("node", "signature", "text")
        )

        edges = workspace.store(
            _links(_build_pivot_tiles(members, block_size), candidates, similarity)
        )
        roots = connected_components(edges)
        unresolved = workspace.store(_find_unresolved_members(members, roots))
        edges = workspace.store(
            _links(
                _cross_tiles(_merge_buckets(unresolved), block_size),
                candidates,
                similarity,
            )
        )
        roots = connected_components(roots.union(edges))

        node_components = _with_component(nodes, roots)
        representative = F.min(
            struct(col("id").isNull(), struct("id", "key").alias("row"))
        )["row"]
        representatives = node_components.groupBy("part").agg(
            representative.alias("first")
        )
        clusters = join_aggregate(node_components, representatives, ["part"]).select(
            "key", "n_shingles", "first"
        )
        return stored(clusters, "text-classes")


def _build_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    hasher = MinHasher(similarity.signature_rows)

    def compute_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, doc_id, text in rows:
            shingles = similarity.shingles(text)
            yield key, doc_id, len(shingles), hasher(shingles).tobytes()

    texts = docs.select(text_hash().alias("key"), "doc_id", text_bytes().alias("text"))
    id_type = texts.schema[1].dataType.simpleString()
    signatures = map_rows(
        texts,
        compute_signatures,
        f"key binary, id {id_type}, n_shingles long, signature binary",
    )
    deduplicated = first_per_group(signatures, ["key"], asc_nulls_last("id"))
    return deduplicated.withColumn("node", monotonically_increasing_id())


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return members of non-singleton LSH buckets, with the block slots each occupies (``places``)."""
    band_bytes = similarity.band_rows * SIGNATURE_TYPE.itemsize
    bands = nodes.filter("n_shingles > 0").withColumn(
        "band", explode(lit(list(range(similarity.bands))))
    )
    members = bands.select(
        xxhash64(
            "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "band",
        "node",
        (1 + col("n_shingles") / _SHINGLES_PER_SLOT).cast("int").alias("places"),
    )
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return join_aggregate(members, bucket_sizes.filter("size > 1"), ["bucket"])


def _build_pivot_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles comparing each bucket's members with its pivot, the one with the most collisions across bands."""
    with_collisions = join_aggregate(
        members, members.groupBy("node").agg(F.sum("size").alias("mates")), ["node"]
    )
    pivots = with_collisions.groupBy("bucket").agg(
        F.max(struct("mates", "node"))["node"].alias("pivot")
    )
    non_pivots = join_aggregate(members, pivots, ["bucket"]).filter("node != pivot")
    pivot_pairs = non_pivots.select("pivot", "node", "places").distinct()
    block_counts = pivot_pairs.groupBy("pivot").agg(
        ceil(F.sum("places") / block_size).alias("blocks")
    )
    tiles = join_aggregate(pivot_pairs, block_counts, ["pivot"]).select(
        col("pivot").alias("bucket"),
        lit(None).cast("int").alias("band"),
        lit(-1).alias("low"),
        _assign_block("blocks").alias("high"),
        explode(array("pivot", "node")).alias("node"),
    )
    block = when(col("node") == col("bucket"), col("low")).otherwise(col("high"))
    return tiles.distinct().withColumns({"block": block, "part": col("node")})


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with slot counts inside and outside the largest (``main``) component."""
    member_components = _with_component(members, roots)
    component_sizes = member_components.groupBy("bucket", "part").agg(
        F.sum("places").alias("places")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("places", "part"))["part"].alias("main"),
        F.max("places").alias("inside"),
        (F.sum("places") - F.max("places")).alias("outside"),
    )
    return join_aggregate(
        member_components, bucket_stats.filter("outside > 0"), ["bucket"]
    )


def _merge_buckets(unresolved: DataFrame) -> DataFrame:
    """Merge buckets with the same main component into one null-band bucket when that reduces comparisons.

    Borderline texts share many buckets with a cluster and would otherwise be compared with it in each.
    """
    slots, inside, outside = map(col, ("places", "inside", "outside"))
    in_main = col("part") == col("main")
    comparisons = F.sum(when(in_main, outside).otherwise(outside + inside))
    nodes = unresolved.groupBy("main", "node", "part", "places").agg(
        comparisons.alias("met")
    )
    merge_stats = nodes.groupBy("main").agg(
        F.sum(when(in_main, slots)).alias("inside"),
        F.sum(when(~in_main, slots)).alias("outside"),
        F.sum(slots.cast("double") * col("met")).alias("meetings_apart"),
    )
    to_merge = merge_stats.filter(
        outside * (outside + 2.0 * inside) < col("meetings_apart")
    )
    merged = join_aggregate(nodes, to_merge, ["main"]).withColumn("bucket", col("main"))
    return anti_join(unresolved, to_merge, ["main"]).unionByName(
        merged, allowMissingColumns=True
    )


def _cross_tiles(unresolved: DataFrame, block_size: int) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, unless both are in its main component."""
    n_other_blocks = ceil(col("outside") / block_size)
    n_main_blocks = ceil(col("inside") / block_size)
    in_main = col("part") == col("main")
    block = when(in_main, n_other_blocks + _assign_block(n_main_blocks)).otherwise(
        _assign_block(n_other_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1,
    )
    tiles = unresolved.withColumn("block", block).withColumn(
        "met", explode(paired_blocks)
    )
    return tiles.withColumns(
        {"low": least("block", "met"), "high": greatest("block", "met")}
    )


def _links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges that form a spanning forest over the components in each tile."""
    sequential_test = SequentialTest(similarity)

    def prune_candidates(groups: Iterator[list[tuple]]) -> Iterator[tuple]:
        for members in groups:
            yield from _filter_candidate_pairs(members, sequential_test, similarity)

    def verify_candidates(groups: Iterator[list[tuple]]) -> Iterator[tuple]:
        for members in groups:
            yield from _find_spanning_edges(members, similarity)

    candidates = disable_broadcast(candidates)
    with_signatures = tiles.join(candidates, "node").select(
        *_TILE_KEYS, "node", "part", "block", "signature"
    )
    schema = "bucket long, band int, low long, high long, node long, part long, partners array<long>"
    filtered = map_groups(with_signatures, _TILE_KEYS, prune_candidates, schema)
    with_texts = filtered.join(candidates, "node").select(*filtered.columns, "text")
    return map_groups(with_texts, _TILE_KEYS, verify_candidates, "node long, root long")


def _filter_candidate_pairs(
    members: list[tuple], sequential_test: SequentialTest, similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Prune a tile's candidate pairs and yield each remaining member with the nodes to verify it against."""
    tile = _, band, low, high = members[0][: len(_TILE_KEYS)]
    *_, nodes, components, blocks, signature_bytes = zip(*members)
    signatures = np.frombuffer(b"".join(signature_bytes), SIGNATURE_TYPE).reshape(
        len(nodes), -1
    )
    order_keys = np.array(nodes if low == high else blocks)
    candidate_mask = np.less.outer(order_keys, order_keys) & np.not_equal.outer(
        components, components
    )
    pairs = sequential_test.survivors(signatures, np.argwhere(candidate_mask))
    if band and len(pairs):
        # Verify a pair that collides in several bands only in the first of them.
        earlier_bands = signatures.reshape(len(nodes), similarity.bands, -1)[:, :band]
        pairs = pairs[
            ~(earlier_bands[pairs[:, 0]] == earlier_bands[pairs[:, 1]])
            .all(axis=2)
            .any(axis=1)
        ]
    adjacency = defaultdict(list)
    for left, right in pairs.tolist():
        adjacency[left].append(nodes[right])
    for idx in set(pairs.ravel().tolist()):
        yield *tile, nodes[idx], components[idx], adjacency[idx]


def _find_spanning_edges(
    members: list[tuple], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    *_, nodes, components, adjacency, texts = zip(*members)
    shingle_sets = dict(zip(nodes, map(similarity.shingles, texts)))
    component_by_node = dict(zip(nodes, components))
    for node, neighbours in zip(nodes, adjacency):
        for neighbour in neighbours:
            target, source = component_by_node[node], component_by_node[neighbour]
            if target != source and similarity.links(
                shingle_sets[node], shingle_sets[neighbour]
            ):
                component_by_node = {
                    member: target if root == source else root
                    for member, root in component_by_node.items()
                }
                yield target, source


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``part``, the current component id of each row's node, defaulting to the node itself."""
    return (
        rows.join(roots, "node", "left")
        .withColumn("part", coalesce("root", "node"))
        .drop("root")
    )


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("node"), n_blocks)
