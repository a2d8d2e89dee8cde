"""Find the connected components formed by similar pairs within candidate buckets.

A bucket may hold a third of the corpus, so its pairs are never fully enumerated. Each member is compared with one
central pivot, which resolves a group of near-duplicates in linear time. Buckets with the same pivot mostly overlap and
are then merged. Members of the same component are not compared, since an edge between them would change nothing. The
remaining cross-component pairs are searched with a tiled self-join. If there are too many of them, as with dissimilar
texts that share a template, the members are first re-bucketed by an exact prefix filter. Every similar pair that shares
a bucket therefore ends up in the same component, regardless of the choice of pivots.
"""

import math
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from stillwell.llm.bloom import BloomLookup
from stillwell.llm.staging import stage
from stillwell.llm.union_find import UnionFind
from stillwell.operators.joins import union_all

# Target number of bucket members per join key in the cross-component search.
TILE_MEMBERS = 512

# New pivots are tried before that search while more pairs than this remain per member. Affects performance only.
MAX_PAIRS_PER_MEMBER = 256

# Per node, the prefix filter costs as much as thousands of cheap checks or dozens of verifications. It is therefore
# applied to buckets with more than ``OUTSIDER_HIGH_THRESHOLD`` outsiders (members outside the largest component). Cheap
# checks prune poorly on sets larger than ``LARGE_SET_SIZE``, so it is also applied to those sets in buckets where more
# than ``OUTSIDER_LOW_THRESHOLD`` of them are outsiders.
OUTSIDER_HIGH_THRESHOLD = 4_096
OUTSIDER_LOW_THRESHOLD = 32
LARGE_SET_SIZE = 1_024


class SimilarityMeasure(Protocol):
    """Interface for filtering and verifying candidate pairs of nodes."""

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Verify distinct candidate pairs of nodes ``a`` and ``b``, and return the similar ones."""

    def sketches(self, nodes: DataFrame) -> DataFrame:
        """Return a staged row of ``node``, ``set_size`` and sketch columns per node. May include additional nodes."""

    def prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return prefix filter postings with columns ``bucket``, ``node``, ``length`` and ``room``.

        Any two similar nodes share a bucket in which each one's ``length`` is at most the other's ``room``.
        """

    def may_match(self) -> tuple[Column, Column]:
        """Return a cheap and an expensive check on the sketches aliased ``a`` and ``b``. Similar pairs pass both."""


def filter_shared_buckets(postings: DataFrame) -> DataFrame:
    """Keep the (``node``, ``bucket``) postings whose bucket contains more than one node.

    Adds ``company``, the total size of a node's buckets, which is highest at the center of a near-duplicate group.
    """
    bucket_sizes = stage(postings.groupBy("bucket").count().filter(col("count") > 1))
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    return stage(
        BloomLookup(bucket_sizes, ["bucket"])
        .inner_join(postings)
        .select("bucket", "node", total_bucket_size)
    )


def find_connected_components(
    members: DataFrame, similarity: SimilarityMeasure
) -> UnionFind:
    """Return the components connected by similar pairs within the buckets from :func:`filter_shared_buckets`."""
    components = UnionFind(members.sparkSession)
    prev_num_pairs = math.inf
    unresolved = stage(
        members.groupBy("bucket").agg(max_by("node", _centrality()).alias("pivot"))
    )
    while True:
        non_pivots = members.join(unresolved, "bucket").filter(
            col("node") != col("pivot")
        )
        pivot_buckets = stage(
            non_pivots.select(
                col("pivot").alias("bucket"), "node", "company"
            ).distinct()
        )
        components.union(
            similarity.confirm(
                pivot_buckets.select(col("bucket").alias("a"), col("node").alias("b"))
            )
        )

        members = stage(components.find(pivot_buckets, "node", "root"))
        unresolved = stage(_find_unresolved_buckets(members))
        size = col("size")
        outsiders = col("outsiders").cast("double")
        num_members, num_pairs = unresolved.agg(
            F.sum(size), F.sum(outsiders * size)
        ).first()
        if not num_members:
            return components
        if not MAX_PAIRS_PER_MEMBER * num_members < num_pairs <= prev_num_pairs / 2:
            remaining = members.join(unresolved, "bucket")
            sketches = similarity.sketches(remaining.select("node").distinct())
            sketched_members = _split_skewed_buckets(
                remaining, sketches, similarity
            ).join(sketches, "node")
            components.union(
                similarity.confirm(
                    _find_cross_component_pairs(sketched_members, similarity)
                )
            )
            return components
        prev_num_pairs = num_pairs


def join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join each pair with the staged ``details`` of its two nodes, aliased ``a`` and ``b``."""
    return (
        pairs.select(col("a").alias("one"), col("b").alias("other"))
        .join(details.alias("b"), col("other") == col("b.node"))
        .join(details.alias("a"), col("one") == col("a.node"))
    )


def _centrality() -> Column:
    """Score a node by its total bucket size, breaking ties by hash so that overlapping buckets agree on a pivot."""
    return col("company") + xxhash64("node") / 2.0**64


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their largest component and a new pivot, a central node of a small one."""
    components = members.groupBy("bucket", "root").agg(
        count("*").alias("size"),
        F.max(_centrality()).alias("best"),
        max_by("node", _centrality()).alias("pivot"),
    )
    buckets = components.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        max_by("root", "size").alias("main_root"),
        max_by("pivot", col("best") / col("size")).alias("pivot"),
    )
    return buckets.filter(col("outsiders") > 0)


def _split_skewed_buckets(
    members: DataFrame, sketches: DataFrame, similarity: SimilarityMeasure
) -> DataFrame:
    """Re-bucket the nodes of skewed buckets by prefix, unless that would produce more candidate pairs.

    Two moved nodes need no comparison in their original buckets, so buckets above the high threshold, whose nodes have
    all moved, are dropped.
    """
    members = members.withColumns({"length": lit(0), "room": lit(0)})
    outsiders = col("outsiders")
    large_sets = members.filter(
        outsiders.between(OUTSIDER_LOW_THRESHOLD, OUTSIDER_HIGH_THRESHOLD)
    )
    large_sets = large_sets.join(
        sketches.filter(col("set_size") > LARGE_SET_SIZE), "node", "left_semi"
    )
    large_set_counts = (
        large_sets.filter(col("root") != col("main_root")).groupBy("bucket").count()
    )
    skewed_members = members.filter(outsiders > OUTSIDER_HIGH_THRESHOLD).unionByName(
        large_sets.join(
            large_set_counts.filter(col("count") > OUTSIDER_LOW_THRESHOLD),
            "bucket",
            "left_semi",
        )
    )
    nodes = stage(
        skewed_members.groupBy("node", "root").agg(F.sum(outsiders).alias("company"))
    )
    if prev_num_pairs := nodes.agg(F.sum(col("company").cast("double"))).first()[0]:
        postings = stage(similarity.prefixes(nodes.select("node")).join(nodes, "node"))
        unresolved = stage(_find_unresolved_buckets(postings))
        if (
            unresolved.agg(F.sum(outsiders.cast("double") * col("size"))).first()[0]
            or 0
        ) <= prev_num_pairs:
            moved_nodes = nodes.selectExpr("node", "true AS has_moved")
            retained = members.filter(outsiders <= OUTSIDER_HIGH_THRESHOLD).join(
                moved_nodes, "node", "left"
            )
            return stage(
                union_all([retained, postings.join(unresolved, "bucket")]).fillna(
                    False, ["has_moved"]
                )
            )
    return members.withColumn("has_moved", lit(False))


def _find_cross_component_pairs(
    members: DataFrame, similarity: SimilarityMeasure
) -> DataFrame:
    """Find candidate pairs by comparing each outsider's sketch against every tile of its bucket."""
    num_tiles = ceil(col("size") / TILE_MEMBERS)
    outsiders = members.filter(col("root") != col("main_root"))
    probes = outsiders.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    tiled = members.withColumn("tile", pmod(xxhash64("node"), num_tiles))
    cheap_check, expensive_check = similarity.may_match()
    join_conditions = [
        col("a.bucket") == col("b.bucket"),
        col("a.tile") == col("b.tile"),
        (col("a.root") < col("b.root")) | (col("b.root") == col("b.main_root")),
        (col("a.length") <= col("b.room")) & (col("b.length") <= col("a.room")),
        ~(col("a.has_moved") & col("b.has_moved")),
        cheap_check,
    ]
    # The explode keeps the expensive check from being pushed down into the join, where it would disable codegen.
    joined = probes.alias("a").join(tiled.hint("merge").alias("b"), join_conditions)
    checked = joined.select("a.node", "b.node", explode(array(expensive_check))).toDF(
        "one", "other", "may_match"
    )
    return _distinct_pairs(checked.filter("may_match"), "one", "other")


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    ).distinct()
