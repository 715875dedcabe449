"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each edge is a row with the larger node ID in ``high`` and the smaller in ``low``. Both steps preserve the components
and never increase the edge count. Each node's minimum neighbour is computed by partial aggregation and added with a
salted join, so no single task collects all the neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.salting import add_group_aggregates
from gatehouse.runtime.scratch import stage


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component.

    The first two columns of ``edges_df`` are node IDs, in either order. Duplicate edges are allowed.
    """
    pairs_df = edges_df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    graph_df = stage(
        pairs_df.select(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        )
    )
    while not _is_forest_of_stars(graph_df):
        graph_df = stage(_small_star(_large_star(graph_df)))
    return graph_df


def _large_star(graph_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = graph_df.toDF("node", "neighbour").union(
        graph_df.select("low", "high")
    )
    larger_neighbours_df = _add_min_neighbour(bidirectional_df).filter(
        F.col("neighbour") > F.col("node")
    )
    return larger_neighbours_df.select(
        F.col("neighbour").alias("high"), F.least("smallest", "node").alias("low")
    )


def _small_star(graph_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("neighbour") == F.col("smallest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    smaller_neighbours_df = _add_min_neighbour(graph_df.toDF("node", "neighbour"))
    return smaller_neighbours_df.select(
        high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _add_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return add_group_aggregates(
        edges_df, "node", "neighbour", F.min("neighbour").alias("smallest")
    )


def _is_forest_of_stars(graph_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = graph_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return not degrees_df.filter((F.col("is_high") == 1) & (F.col("links") > 1)).count()
