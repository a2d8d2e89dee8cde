"""Distributed union-find over a parent-pointer table, with unions and path compression batched in each iteration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, stack

from stillwell.llm.staging import stage, coalesce_if_small
from stillwell.schemas import LONG, empty_dataframe, build_schema


class UnionFind:
    """Disjoint sets of integer nodes. The root of each set is its smallest node.

    Only non-root nodes are stored, and between calls each points directly to its root. As in Borůvka's
    algorithm, every iteration at least halves the number of sets that still have an edge. No step collects a whole set
    in one place: roots are chosen by partial aggregation, and adaptive query execution splits joins that are skewed on
    a large set's root. Iterations over few edges, including the final ones for any input size, need no shuffle.
    """

    def __init__(self, spark: SparkSession):
        self._parents = empty_dataframe(spark, build_schema(child=LONG, parent=LONG))

    def find(self, df: DataFrame, node_col: str, root_col: str) -> DataFrame:
        """Return ``df`` with the root of each node in ``node_col`` added as ``root_col``."""
        return _lookup_parent(self._parents, df, node_col, root_col)

    def union(self, edges: DataFrame) -> None:
        """Merge the sets containing nodes ``a`` and ``b`` for every edge."""
        edges = _edges_between_roots(self._parents, edges)
        while not edges.isEmpty():
            self._parents = _compress_paths(
                stage(self._parents.unionByName(_hook_roots(edges)))
            )
            edges = _edges_between_roots(coalesce_if_small(self._parents), edges)


def _edges_between_roots(parents: DataFrame, edges: DataFrame) -> DataFrame:
    with_roots = _lookup_parent(
        parents, _lookup_parent(parents, edges, "a", "a_root"), "b", "b_root"
    )
    root_edges = with_roots.select(
        least("a_root", "b_root").alias("a"), greatest("a_root", "b_root").alias("b")
    )
    return coalesce_if_small(stage(root_edges.filter(col("a") != col("b")).distinct()))


def _hook_roots(edges: DataFrame) -> DataFrame:
    """Hook each root in ``edges`` to its smallest neighbor, or to that node's smallest neighbor.

    A parent is always smaller than its child.
    """
    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("child", "neighbor")
    )
    min_neighbors = coalesce_if_small(
        stage(symmetric_edges.groupBy("child").agg(F.min("neighbor").alias("parent")))
    )
    hooks = _lookup_parent(min_neighbors, min_neighbors, "parent", "next").select(
        "child", least("parent", "next").alias("parent")
    )
    return hooks.filter(col("parent") < col("child"))


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points to its root. Each iteration halves the tree depth."""
    while True:
        pointers = coalesce_if_small(parents)
        if (
            pointers.select("parent")
            .distinct()
            .intersect(pointers.select("child"))
            .isEmpty()
        ):
            return parents
        with_grandparents = _lookup_parent(pointers, pointers, "parent", "grandparent")
        parents = stage(
            with_grandparents.select("child", col("grandparent").alias("parent"))
        )


def _lookup_parent(
    parents: DataFrame, df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    pointers = parents.select(
        col("child").alias(node_col), col("parent").alias(output_col)
    )
    return df.join(pointers, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )
