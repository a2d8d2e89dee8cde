"""A blocked Bloom filter built from DataFrame operations, and joins that use it to avoid a full shuffle.

All bits of a key fall in one block of four 64-bit words (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). The filter is therefore a table with one row per block: building it takes one ``bit_or`` aggregation,
and probing it takes one broadcast lookup per row.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from stillwell.llm.staging import hint_shuffle_hash_if_small
from stillwell.operators.joins import fits_broadcast

# Sixteen bits per key give a false positive rate of about 1 in 700.
KEYS_PER_BLOCK = 16

# Caps the broadcast filter at 32 MiB. An overloaded filter has more false positives, but never false negatives.
MAX_BLOCKS = 1 << 20

_WORD_COLUMNS = [f"bloom_word_{i}" for i in range(4)]


class BloomLookup:
    """A Bloom-filtered lookup table for selective joins with a much larger table on ``join_keys``.

    Only rows that pass the filter reach the exact hash join, which removes the false positives. That join is a
    broadcast join if ``lookup_df`` is small enough, and otherwise a shuffle join in which AQE splits skewed keys.
    Null keys never match. ``lookup_df`` is read more than once and should be staged.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        max_blocks: int = MAX_BLOCKS,
    ):
        self._on = list(join_keys)
        count = lookup_df.count()
        self._entries = (
            broadcast(lookup_df)
            if fits_broadcast(lookup_df)
            else hint_shuffle_hash_if_small(lookup_df, count)
        )
        self._size = min(max_blocks, count // KEYS_PER_BLOCK + 1)
        word_aggs = [bit_or(mask).alias(word) for word, mask in _masks().items()]
        self._blocks = self._hashed(lookup_df).groupBy("bloom_block").agg(*word_aggs)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that might have a match and rows that definitely do not."""
        probed_df = self._hashed(df).join(
            broadcast(self._blocks), "bloom_block", "left"
        )
        might_match = reduce(
            and_,
            [
                col(word).bitwiseAND(mask).eqNullSafe(mask)
                for word, mask in _masks().items()
            ],
        )
        return probed_df.filter(might_match).select(df.columns), probed_df.filter(
            ~might_match
        ).select(df.columns)

    def inner_join(self, df: DataFrame) -> DataFrame:
        candidates_df, _ = self.split(df)
        return candidates_df.join(self._entries, self._on)

    def left_join(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` with the lookup table, scanning ``df`` twice to avoid a full shuffle."""
        candidates_df, unmatched_df = self.split(df)
        return candidates_df.join(self._entries, self._on, "left").unionByName(
            unmatched_df, allowMissingColumns=True
        )

    def anti_join(self, df: DataFrame) -> DataFrame:
        """Anti join ``df`` with the lookup table, scanning ``df`` twice to avoid a full shuffle."""
        candidates_df, unmatched_df = self.split(df)
        return unmatched_df.unionByName(
            candidates_df.join(self._entries, self._on, "left_anti")
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("bloom_hash", xxhash64(*self._on))
        return hashed_df.withColumn(
            "bloom_block", pmod(xxhash64("bloom_hash"), lit(self._size))
        )


def _masks() -> dict[str, Column]:
    """Return a key's two-bit mask for each word of its block. Each bit position comes from six bits of the hash."""

    def bit_mask(index: int) -> Column:
        return expr(f"shiftleft(1L, int(shiftright(bloom_hash, {6 * index}) & 63))")

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
