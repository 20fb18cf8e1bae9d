"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each
iteration merges every node into a nearby node of low random rank, so the graph shrinks
geometrically and even a long chain needs only a logarithmic number of iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lurewatch.operators.joins import lookup
from lurewatch.sources.scratch import delete_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (a, b) with its `component`, identified by a member node.

    Nodes that have only self-loops are omitted.
    """
    merge_history = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        merges = materialize(
            _find_merge_targets(edges, seed=len(merge_history)), "merges"
        )
        merge_history.append(merges)
        prev_edges = edges
        edges = _normalize_edges(_relabel_nodes(edges, merges, "a", "b"))
        delete_materialized(prev_edges)

    components = (
        merge_history.pop() if merge_history else edges.toDF("node", "component")
    )
    for merges in reversed(merge_history):
        components = _relabel_nodes(merges, components, "component")
    return components.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    loop_free = edges.filter(col("a") != col("b"))
    undirected = loop_free.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(undirected.distinct(), "edges")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, or to that neighbour's own if it ranks lower.

    The second hop contracts a star subgraph in one iteration, regardless of the hub's rank.
    """

    def rank(node: str) -> Column:
        return xxhash64(lit(seed), node)

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop = adjacency.groupBy("node").agg(
        min_by("neighbour", rank("neighbour")).alias("near")
    )
    two_hop = lookup(one_hop, one_hop.toDF("near", "far"), ["near"])
    target = when(rank("far") < rank("near"), col("far")).otherwise(col("near"))
    return two_hop.select("node", target.alias("component"))


def _relabel_nodes(
    materialized: DataFrame, merges: DataFrame, *columns: str
) -> DataFrame:
    df = materialized
    for column in columns:
        mapping = merges.select(
            col("node").alias(column), col("component").alias("_merged")
        )
        df = lookup(df, mapping, [column], "left", counted_in=materialized)
        df = df.withColumn(column, coalesce("_merged", column)).drop("_merged")
    return df
