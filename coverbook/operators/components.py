"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and a chain converges in a number of iterations logarithmic in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.operators.joins import with_group_aggregates
from coverbook.operators.reuse import write_and_reread


def _with_group_min(df: DataFrame, key: str, value_col: str) -> DataFrame:
    return with_group_aggregates(df, [key], [value_col], F.min, least=F.col(value_col))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour"))
    backward = F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour"))
    return edges.select(F.inline(F.array(forward, backward)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_group_min(_symmetrize_edges(edges), "node", "neighbour")
    return neighbours.where(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"), F.least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    neighbours = _with_group_min(edges, "high", "low")
    return neighbours.select(
        source_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("neighbours"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("has_lesser"),
        )
    )
    return degrees.where(F.col("has_lesser") & (F.col("neighbours") > 1)).isEmpty()


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component as ``group_id``.

    The smallest node itself is omitted; use a left join and a coalesce to label any set of nodes.
    """
    edges = raw_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = write_and_reread(edges.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = write_and_reread(_small_star(write_and_reread(_large_star(edges))))
    return edges.toDF("node", "group_id")


def group_by_shared_traits(
    traits: DataFrame, node_col: str, trait_col: str
) -> DataFrame:
    """Group nodes that are connected by shared traits, directly or transitively.

    Returns one row per distinct node, with its group's smallest node as ``group_id``. Nodes must
    not be null; null traits create no edges. Nodes sharing a trait are connected to the smallest of
    them rather than pairwise, so even a very common trait adds only one edge per node.
    """
    edges = _with_group_min(
        traits.where(F.col(trait_col).isNotNull()), trait_col, node_col
    )
    components = connected_components(edges, node_col, "least").toDF(
        node_col, "group_id"
    )
    labelled_nodes = (
        traits.select(node_col).distinct().join(components, node_col, "left")
    )
    return labelled_nodes.select(
        node_col, F.coalesce("group_id", node_col).alias("group_id")
    )
