"""Connected components by alternating star steps (Kiveris et al., "Connected Components in MapReduce", 2014).

The number of iterations grows with the logarithm of a component's size, regardless of its diameter, and no step
collects all the nodes of a component in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from stillwell.operators.joins import join_lookup
from stillwell.storage.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes are omitted from the result.
    """
    edges = materialize(
        input_edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbors, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, _min_neighbors(edges), ["high"])
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
