"""Distributed union-find over an edge list, with the forest stored as a DataFrame.

Each iteration attaches every root to its smallest adjacent root, then compresses paths by pointer
jumping. The number of roots with remaining edges halves at least every two iterations. Large
components are only aggregated or joined, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.corpus import store


def find_roots(
    df: DataFrame, forest_df: DataFrame | None, node_col: str, root_col: str
) -> DataFrame:
    """Set ``root_col`` to the parent of ``node_col``, or to the node itself if it has none."""
    if forest_df is None:
        return df.withColumn(root_col, F.col(node_col))
    parents_df = forest_df.select(
        F.col("child").alias(node_col), F.col("parent").alias("found")
    )
    joined_df = df.join(parents_df, node_col, "left")
    return joined_df.withColumn(root_col, F.coalesce("found", node_col)).drop("found")


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    while True:
        forest_df = store(forest_df, "forest")
        children_df = forest_df.select(F.col("child").alias("parent"))
        if forest_df.join(children_df, "parent", "left_semi").isEmpty():
            return forest_df
        forest_df = find_roots(
            find_roots(forest_df, forest_df, "parent", "parent"),
            forest_df,
            "parent",
            "parent",
        )


def union(edges_df: DataFrame, forest_df: DataFrame | None = None) -> DataFrame | None:
    """Merge the connected components of each edge's endpoints, ``one`` and ``other``.

    Args:
        edges_df: Pairs of non-null nodes, in any order and possibly duplicated. Read only once.
        forest_df: Output of a previous call, to update incrementally.

    Returns:
        Rows mapping each ``child`` to its ``parent``, the smallest node in its component, or None
        if no two nodes are connected yet. Roots have no row.
    """
    while True:
        root_edges_df = find_roots(
            find_roots(edges_df, forest_df, "one", "one"), forest_df, "other", "other"
        )
        cross_component_df = root_edges_df.filter("one != other").select(
            F.greatest("one", "other").alias("one"),
            F.least("one", "other").alias("other"),
        )
        edges_df = store(cross_component_df.distinct(), "links")
        if edges_df.isEmpty():
            return forest_df
        new_parents_df = edges_df.groupBy(F.col("one").alias("child")).agg(
            F.min("other").alias("parent")
        )
        forest_df = _compress_paths(
            new_parents_df
            if forest_df is None
            else forest_df.unionByName(new_parents_df)
        )
