"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    when,
)

from skyquilt.functions.expressions import explode_records
from skyquilt.operators.joins import lookup_join
from skyquilt.workspace import (
    compact_partitions,
    checkpoint_rows,
    checkpoint_with_aggregates,
)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column ``edge_list`` with its ``component``, the smallest reachable node.

    Self-loops, duplicate edges and edges with a null endpoint are ignored. Each step needs only a node's minimum
    neighbour, so adjacency lists are never collected and a high-degree node's edges stay spread across tasks.
    """
    valid_edges = edge_list.toDF("a", "b").filter("a != b")
    oriented_edges = valid_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    # No step adds edges, so this count bounds the size of all later tables.
    edges, (n_edges,) = checkpoint_with_aggregates(
        oriented_edges.distinct(), count("*")
    )
    edges = compact_partitions(edges, n_edges)
    is_active = expr("least < node AND degree > 1")
    while True:
        # The graph has converged to a set of stars once each node with a smaller neighbour has no other neighbour.
        nodes, (n_active,) = checkpoint_with_aggregates(
            compact_partitions(_node_stats(edges), n_edges), count_if(is_active)
        )
        if not n_active:
            return nodes.select("node", col("least").alias("component"))
        updated_edges = _small_star(
            _large_star(edges, nodes.filter(is_active)), n_edges
        )
        edges = checkpoint_rows(compact_partitions(updated_edges.distinct(), n_edges))


def _node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum of the node and its neighbours."""
    high, low = col("high"), col("low")
    endpoints = edges.select(
        explode_records({"node": high, "least": low}, {"node": low, "least": low})
    )
    return endpoints.groupBy("node").agg(
        F.min("least").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, active_nodes: DataFrame) -> DataFrame:
    """Reconnect each active node's larger neighbours to its minimum neighbour."""
    min_neighbours = active_nodes.select(col("node").alias("low"), "least")
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    bounds = edges.groupBy("high").agg(
        F.min("low").alias("least"), F.max("low").alias("greatest")
    )
    joined = lookup_join(
        edges,
        compact_partitions(bounds.filter("least < greatest").drop("greatest"), n_edges),
        ["high"],
        "left",
    )
    high = when(col("least") < col("low"), col("low")).otherwise(col("high"))
    return joined.select(high.alias("high"), coalesce("least", "low").alias("low"))
