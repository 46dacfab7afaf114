"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step reconnects edges to the minimum neighbour without increasing the edge count. After a
number of rounds roughly logarithmic in the longest path, every component is a star centred on its
minimum node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.llm.groups import coalesce_if_small, with_group_aggregates
from kerbsight.sources.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, return one edge from each node to its component's minimum.

    The minimum node has no row of its own. The result is a scratch table.
    """
    canonical_edge = (
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges_df = materialize(
        edges_df.filter("node != other").select(*canonical_edge).distinct(), "links"
    )
    while not _is_star_forest(current_df := coalesce_if_small(edges_df)):
        edges_df = materialize(_small_star(_large_star(current_df)).distinct(), "links")
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges_df.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, ["node"], F.min("other").alias("smallest"), spread_by="other"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        "other > node"
    )
    return larger_neighbours_df.select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges_df).select(
        source_node.alias("node"), F.col("smallest").alias("other")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    is_inner = (F.count("*") > 1) & (F.min("other") < F.col("node"))
    return (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("`inner`")
        .isEmpty()
    )
