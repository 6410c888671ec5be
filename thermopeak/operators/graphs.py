"""Connected components and subtree aggregation, each in a logarithmic number of iterations.

Every iteration is checkpointed, so losing an executor recomputes at most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.functions.folds import Aggregate, build_aggregations
from thermopeak.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected ``(node, neighbour)`` edges.

    A component is identified by one of its nodes. Nodes with no edge to another node are omitted.

    Each iteration contracts every node into the lowest-hash node in its neighbourhood. This shrinks
    any graph, including long chains, by a constant factor (Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    while True:
        edges = materialize(_symmetrize_edges(edges))
        if mappings and edges.isEmpty():
            break
        mappings.append(_choose_leaders(edges, seed=len(mappings)))
        edges = _relabel_nodes(
            _relabel_nodes(edges, mappings[-1], "node"), mappings[-1], "neighbour"
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, labels, "component")
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "neighbour"
    )
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(both_directions)
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("id")
        )

    leader = F.least(build_sort_key("node"), F.min(build_sort_key("neighbour")))["id"]
    return edges.groupBy("node").agg(leader.alias("component"))


def _relabel_nodes(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    return (
        df.join(labels.toDF("_old", "_new"), F.col(column) == F.col("_old"), "left")
        .withColumn(column, F.coalesce("_new", column))
        .select(df.columns)
    )


def aggregate_subtrees(
    edges: DataFrame, values: DataFrame, keys: Sequence[str], /, **folds: Aggregate
) -> DataFrame:
    """Aggregate ``values`` over each node and its descendants, grouped by ``keys``.

    ``edges`` holds one ``(node, parent)`` per node; ``values`` holds one row per ``node`` and key.
    Cycles are allowed: each node on a cycle aggregates every node that reaches it exactly once.

    Totals are propagated 1, 2, 4, ... levels up (pointer doubling), so even long chains do not
    require the full transitive closure.
    """
    ancestor_tables, cycle_reaching_nodes = _build_ancestor_tables(edges)
    totals = values
    for ancestors in ancestor_tables:
        self_and_ancestor = F.explode(F.array_compact(F.array("node", "target")))
        totals = (
            totals.join(ancestors, "node", "left")
            .select(self_and_ancestor.alias("node"), *keys, *folds)
            .groupBy("node", *keys)
            .agg(*build_aggregations(folds))
        )

    cycle_nodes = cycle_reaching_nodes.select(
        F.col("target").alias("node"), "cycle"
    ).distinct()
    cycle_totals = (
        values.join(cycle_reaching_nodes, "node")
        .groupBy("cycle", *keys)
        .agg(*build_aggregations(folds))
    )
    return totals.join(cycle_nodes, "node", "left_anti").unionByName(
        cycle_totals.join(cycle_nodes, "cycle").drop("cycle")
    )


def _build_ancestor_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return ancestor (``target``) tables for 1, 2, 4, ... levels up, and nodes that reach a cycle.

    For the latter, ``target`` is a node on the cycle and ``cycle`` is the cycle's minimum node ID.
    The iteration has converged when another doubling reduces none of the three counts.
    """
    parent = F.col("parent")
    ancestors = edges.filter(parent.isNotNull()).select(
        "node",
        parent.alias("target"),
        parent.alias("least"),
        F.col("node").alias("cycle"),
    )
    ancestor_tables, previous_counts = [], None
    while True:
        counts = ancestors.agg(
            F.count("*"), *map(F.count_distinct, ("target", "cycle"))
        ).first()
        if counts[0] == 0:
            return ancestor_tables, ancestors
        if counts == previous_counts:
            return ancestor_tables[:-1], ancestors
        ancestor_tables.append(ancestors.select("node", "target"))
        previous_counts = counts
        next_hop = ancestors.select("node", "target", "least").toDF(
            "target", "_beyond", "_least_beyond"
        )
        ancestors = materialize(
            ancestors.join(next_hop, "target").select(
                "node",
                F.col("_beyond").alias("target"),
                F.least("least", "_least_beyond").alias("least"),
                F.col("_least_beyond").alias("cycle"),
            )
        )
