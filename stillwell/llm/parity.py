"""Parity bitmap filters that prune most pairs below a Jaccard threshold, with no false negatives.

Each set member flips one bit, so the Hamming distance of two bitmaps is a lower bound on the size of the sets'
symmetric difference (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations",
2017).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    collect_list,
    count,
    expr,
    flatten,
    sort_array,
    struct,
    when,
)

from stillwell.llm.staging import stage
from stillwell.operators.joins import union_all

# Approximate maximum number of members per 2,048-bit page. A bitmap's page count is rounded up to a power of two.
MEMBERS_PER_PAGE = 1_024

_WORD_COLUMNS = [f"parity_{number}" for number in range(32)]


def build_parity_sketches(sets: DataFrame) -> DataFrame:
    """Compute the ``set_size`` and parity bitmap of each ``node`` from its array of distinct 64-bit ``members``.

    The bitmap is XOR-folded to one page, with a column per word. Multi-page bitmaps are also kept in full as ``wide``.
    """
    num_pages = f"shiftleft(1, int(ceil(log2(greatest(size(members) / {MEMBERS_PER_PAGE}, 1))))) AS pages"
    members = sets.selectExpr("node", num_pages, "members").selectExpr(
        "node", "pages", "explode_outer(members) AS member"
    )
    bit_masks = members.selectExpr(
        "node",
        "pages",
        "shiftright(member, 11) & (pages - 1) AS page",
        "shiftright(member, 6) & 31 AS word",
        "shiftleft(1L, int(member & 63)) AS flip",
    )
    word_aggs = [
        f"coalesce(bit_xor(flip) FILTER (WHERE word = {i}), 0) AS {name}"
        for i, name in enumerate(_WORD_COLUMNS)
    ]
    pages = stage(
        bit_masks.groupBy("node", "pages", "page").agg(
            count("flip").alias("set_size"), *map(expr, word_aggs)
        )
    )

    full_bitmap = flatten(
        sort_array(collect_list(struct("page", array(*_WORD_COLUMNS).alias("words"))))[
            "words"
        ]
    )
    folded = (
        pages.filter("pages > 1")
        .groupBy("node")
        .agg(
            F.sum("set_size").alias("set_size"),
            *[bit_xor(name).alias(name) for name in _WORD_COLUMNS],
            when(count("*") == F.max("pages"), full_bitmap).alias("wide"),
        )
    )
    sketches = union_all(
        [pages.filter("pages = 1").drop("pages", "page"), stage(folded)]
    )
    # Parquet makes all columns nullable. A null check per word would make the comparison too large to JIT-compile.
    return sketches.fillna(0, ["set_size", *_WORD_COLUMNS])


def similarity_prefilters(threshold: Fraction) -> tuple[Column, Column]:
    """Return a coarse and a fine predicate for whether the sketches aliased ``a`` and ``b`` may reach ``threshold``.

    Most pairs are rejected by set size or by the first half of the folded bitmap, so those checks run first.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def is_within_bound(distance: str) -> str:
        return f"bigint({distance}) * {denominator + numerator}L <= (a.set_size + b.set_size) * {denominator - numerator}L"

    # Doubles sum these small counts exactly and avoid the overflow check on each integer addition.
    popcounts = [f"double(bit_count(a.{word} ^ b.{word}))" for word in _WORD_COLUMNS]
    coarse_distances = [
        "abs(a.set_size - b.set_size)",
        " + ".join(popcounts[: len(popcounts) // 2]),
        " + ".join(popcounts),
    ]

    # If one bitmap is twice as wide as the other, XOR-fold its second half onto the first.
    min_width = "least(size(a.wide), size(b.wide))"
    xor_word = f"a.wide[at] ^ b.wide[at] ^ coalesce(get(a.wide, at + {min_width}), get(b.wide, at + {min_width}), 0L)"
    hamming_distance = f"aggregate(sequence(0, {min_width} - 1), 0, (total, at) -> total + bit_count({xor_word}))"
    fine_distance = f"if(array_size(a.wide) + array_size(b.wide) <= 3 * {min_width}, {hamming_distance}, 0)"
    return expr(" AND ".join(map(is_within_bound, coarse_distances))), expr(
        is_within_bound(fine_distance)
    )
