"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and the edge count
never increases. Each step is an aggregation and a salted join, so a node with millions of
neighbours never has all its edges in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from funnelwright.functions.columns import explode_rows
from funnelwright.operators.skew import HotKeys, detect_hot_keys, salted_lookup_join
from funnelwright.sources.scratch import materialise


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (`node`, `root`) for each non-root node; the root is its component's minimum id."""
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        oriented_edges = materialise(oriented_edges.distinct(), "components")
        if _is_star_forest(oriented_edges):
            return oriented_edges
        oriented_edges = _small_star(
            _large_star(oriented_edges), detect_hot_keys(oriented_edges, "node")
        )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its root to that root's own minimum root, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return salted_lookup_join(edges, min_roots, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return salted_lookup_join(
        edges, _min_root_per_node(edges), "node", hot=hot_nodes
    ).select(new_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one edge."""
    endpoints = explode_rows(
        {"id": col(endpoint), "has_root": lit(endpoint == "node")}
        for endpoint in ("node", "root")
    )
    is_unconverged = bool_or("has_root") & (count("*") > 1)
    return (
        edges.select(endpoints)
        .groupBy("id")
        .agg(is_unconverged.alias("open"))
        .filter("open")
        .isEmpty()
    )
