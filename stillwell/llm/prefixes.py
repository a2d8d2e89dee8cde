"""Positional prefix filtering for Jaccard similarity joins (Xiao et al., "Efficient Similarity Joins", 2008).

With set members in one global order, rarest first, the overlap of two sets is bounded by the suffixes that start at their
first common member. Dissimilar texts that share a common template fill their prefixes with their own rarer members before
the template begins, so they never become a candidate pair. Similar sets always do.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    desc,
    explode_outer,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stillwell.llm.staging import stage

# Posting lists are split into tiles of about this many sets, so a member of every set does not create an oversized row.
TILE_SETS = 16_384


def build_prefix_postings(
    sets_df: DataFrame, set_count: int, threshold: Fraction
) -> DataFrame:
    """Build postings (``bucket``, ``node``, ``length``, ``room``) from each ``node`` and its array of distinct ``members``.

    ``length`` is the size of the node's set. ``room`` is the maximum size of a set that can reach ``threshold`` with it
    if this is their first common bucket. Any two similar sets share a bucket in which each set's ``length`` is at most
    the other's ``room``.

    Members that occur in exactly the same sets share a bucket, so a template with thousands of shingles is indexed once.
    """
    numerator, denominator = threshold.as_integer_ratio()
    tile = pmod(xxhash64("node"), lit(set_count // TILE_SETS + 1)).alias("tile")
    posting = struct("node", size("members").cast("long").alias("length")).alias(
        "holder"
    )
    exploded_df = sets_df.select(tile, posting, "members").select(
        "tile", "holder", explode_outer("members").alias("member")
    )
    posting_lists = exploded_df.groupBy("member", "tile").agg(
        sort_array(collect_list("holder")).alias("list"),
        bit_xor(xxhash64("holder")).alias("hash"),
    )

    member_window = Window.partitionBy("member")
    bucket_cols = {
        "holders": F.sum(size("list")).over(member_window),
        "bucket": bit_xor("hash").over(member_window),
    }
    suffix_window = Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    prefixes = stage(
        posting_lists.withColumns(bucket_cols)
        .groupBy(*bucket_cols, "list")
        .count()
        .select(*bucket_cols, "count", inline("list"))
        .withColumn("rest", F.sum("count").over(suffix_window))
        .selectExpr(
            "bucket",
            "node",
            "length",
            f"rest * {numerator + denominator}L div {numerator}L - length AS room",
        )
        .filter(col("room") * denominator >= col("length") * numerator)
    )
    bucket_bounds = stage(
        prefixes.groupBy("bucket").agg(
            F.min("length").alias("shortest"), F.max("room").alias("roomiest")
        )
    )
    within_bounds = (col("room") >= col("shortest")) & (
        col("length") <= col("roomiest")
    )
    return (
        prefixes.join(bucket_bounds, "bucket")
        .filter(within_bounds)
        .select(prefixes.columns)
    )
