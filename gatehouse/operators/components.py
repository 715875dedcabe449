"""Connected components by randomised contraction.

In each iteration every node picks the minimum of itself and its neighbours as
its leader. The resulting groups become the nodes of a smaller graph, and fully
contracted components drop out. Iterations alternate between two orderings.
Ordering by node ID contracts a star centred on its smallest node in one step.
Ordering by a reseeded hash shrinks even a long chain by a constant factor; see
Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.lookup import Lookup, attach
from gatehouse.operators.skew import find_hot_keys
from gatehouse.runtime.scratch import MeasuredTable, stage_and_measure


def find_group_members(members: DataFrame, keys: list[str]) -> DataFrame:
    """Return rows whose ``keys`` are shared by distinct nodes, adding the group's minimum ``node`` as ``hub``."""
    groups = members.groupBy(*keys).agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    return attach(
        members, groups.filter(F.col("hub") < F.col("last")).drop("last"), keys, "inner"
    )


def build_group_edges(members: DataFrame, keys: list[str]) -> DataFrame:
    """Build an edge from each ``node`` to the minimum node (``other``) with the same ``keys``.

    This gives one edge per member rather than one per pair. Non-skewed keys use a window with a single
    shuffle. For hot keys, the minimum node is found by aggregation instead.
    """
    hot_keys = find_hot_keys(members, keys)
    non_skewed_df, skewed_df = hot_keys.split(members)
    min_node = F.first("node").over(
        Window.partitionBy(*keys)
        .orderBy("node")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    edges = non_skewed_df.select("node", min_node.alias("other"))
    if hot_keys:
        edges = edges.union(find_group_members(skewed_df, keys).select("node", "hub"))
    return edges.filter(F.col("node") != F.col("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to an ``other`` with its ``component``, identified by an arbitrary member node."""
    both_directions = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    graph = _stage_distinct_edges(edges.select(F.inline(both_directions)))
    mappings = []
    while graph.row_count:
        leaders = Lookup(_assign_leaders(graph.rows, len(mappings)), ["node"])
        mappings.append(leaders.table)
        # Edges are stored in both directions, so it is safe to relabel one endpoint, swap, then relabel the other.
        swapped_edges = leaders.attach(graph.rows).select(
            F.col("other").alias("node"), F.col("component").alias("other")
        )
        graph = _stage_distinct_edges(
            leaders.attach(swapped_edges).select(
                F.col("component").alias("node"), "other"
            )
        )

    labels = (
        mappings.pop()
        if mappings
        else graph.rows.withColumnRenamed("other", "component")
    )
    for mapping in reversed(mappings):
        merges = labels.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        labels = attach(mapping, merges, ["component"])
        labels = labels.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _stage_distinct_edges(edges: DataFrame) -> MeasuredTable:
    return stage_and_measure(edges.filter(F.col("node") != F.col("other")).distinct())


def _assign_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def priority(name: str) -> Column:
        return F.xxhash64(F.lit(iteration), name) if iteration % 2 else F.col(name)

    min_neighbours = edges.groupBy("node").agg(
        F.min_by("other", priority("other")).alias("other")
    )
    leader = F.when(priority("other") < priority("node"), F.col("other")).otherwise(
        F.col("node")
    )
    return min_neighbours.select("node", leader.alias("component"))
