"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from quoteloom.operators.joins import join_aggregate
from quoteloom.session import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with the smallest node in its component as ``root``.

    The number of iterations is logarithmic in component size, regardless of diameter, and no step
    collects all of a node's neighbours in a single task.
    """
    oriented_edges = truncate_lineage(_orient_edges(edges, *edges.columns))
    while not _is_star_forest(oriented_edges):
        oriented_edges = truncate_lineage(_small_star(_large_star(oriented_edges)))
    return oriented_edges.union(oriented_edges.select("root", "root").distinct())


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Direct edges from the larger ``node`` to the smaller ``root``, dropping self-loops and duplicates."""
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "root"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_roots, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(edges, _min_root_per_node(edges), ["node"])
    src_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _orient_edges(
        joined.select(src_node.alias("moved"), "least"), "moved", "least"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("downward", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("downward").alias("downward"), count("*").alias("links")
    )
    return degrees.filter((col("downward") == 1) & (col("links") > 1)).isEmpty()
