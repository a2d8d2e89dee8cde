"""b-bit MinHash signatures (Li and König, 2010) and multi-index hashing to search them (Norouzi et al., 2012).

A signature is a sequence of symbols, each a few bits of one MinHash value. The Hamming distance between two signatures
is the number of symbols that differ. If signatures are split into m chunks, any two within distance d have a chunk with
at most d // m mismatches. Indexing each chunk once for every way of masking out that many symbols therefore guarantees
that the two signatures share a key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, xxhash64

from stillwell.llm.hashing import mix64

# Number of shingles permuted at a time, which bounds memory usage on long texts.
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class HammingIndex:
    """The layout of the signatures and their index.

    Signatures are stored as bit planes: each word holds the same bit of 64 symbols, so comparing two signatures takes
    only a few bitwise operations.

    Attributes:
        max_distance: Signatures within this Hamming distance are guaranteed to share a key.
        symbols: Number of MinHash values per signature. Must be a multiple of 64.
        bits: Bits kept per MinHash value. A key covers only a few symbols, so this must make random collisions rare.
        chunk_errors: Mismatches allowed per chunk. Higher values give longer chunks and more selective keys, at the
            cost of more keys.
    """

    max_distance: int
    symbols: int = 128
    bits: int = 12
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.symbols % 64 or self.symbols // self.chunks <= self.chunk_errors:
            raise ValueError(
                "The symbols must be a multiple of 64, and each chunk must have more than its errors."
            )

    @classmethod
    def for_similarity(
        cls, threshold: float, miss_rate: float = 1e-5, symbols: int = 128
    ) -> HammingIndex:
        """Create an index with a false negative rate of at most ``miss_rate`` for pairs exactly at ``threshold``."""
        cdf = 0.0
        for distance in range(symbols + 1):
            cdf += (
                math.comb(symbols, distance)
                * (1 - threshold) ** distance
                * threshold ** (symbols - distance)
            )
            if cdf >= 1 - miss_rate:
                break
        return cls(distance, symbols)

    @property
    def chunks(self) -> int:
        return self.max_distance // (self.chunk_errors + 1) + 1

    @property
    def columns(self) -> list[str]:
        """The column names of a signature's words, in the order returned by :meth:`sign`."""
        return [
            f"plane_{bit}_{word}"
            for bit in range(self.bits)
            for word in range(self.symbols // 64)
        ]

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty set of 64-bit shingle hashes."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        blocks = (
            values[start : start + _BLOCK_SIZE]
            for start in range(0, len(values), _BLOCK_SIZE)
        )
        minhashes = np.minimum.reduce(
            [(self._multipliers * block).min(axis=1) for block in blocks]
        )
        planes = mix64(minhashes.astype(np.uint64)) >> np.arange(
            self.bits, dtype=np.uint64
        )[:, None] & np.uint64(1)
        return (
            np.packbits(planes.astype(np.uint8), axis=1, bitorder="little")
            .view("<i8")
            .ravel()
        )

    def postings(self, signatures: DataFrame) -> DataFrame:
        """Return a (``node``, ``bucket``) row for each signature, chunk and combination of masked-out symbols."""
        num_words = self.symbols // 64
        masks_sql = ", ".join(
            f"struct({', '.join(f'{word}L' for word in mask)})"
            for mask in self._masks()
        )
        mask_cols = [f"mask_{word}" for word in range(num_words)]
        masked = [
            col(name).bitwiseAND(col(mask_cols[i % num_words]))
            for i, name in enumerate(self.columns)
        ]
        exploded_df = signatures.select(
            "*", inline(expr(f"array({masks_sql})")).alias(*mask_cols)
        )
        return exploded_df.select("node", xxhash64(*mask_cols, *masked).alias("bucket"))

    def is_close(self) -> Column:
        """Check whether the signatures aliased ``a`` and ``b`` are within ``max_distance``."""
        diff_words = [
            " | ".join(
                f"(a.plane_{bit}_{word} ^ b.plane_{bit}_{word})"
                for bit in range(self.bits)
            )
            for word in range(self.symbols // 64)
        ]
        return (
            expr(" + ".join(f"bit_count({word})" for word in diff_words))
            <= self.max_distance
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per symbol, each defining a permutation of the 32-bit integers."""
        return (
            mix64(np.arange(1, self.symbols + 1, dtype=np.uint64)).astype(np.uint32)
            | np.uint32(1)
        )[:, None]

    def _masks(self) -> list[list[int]]:
        masks = []
        for chunk in np.array_split(np.arange(self.symbols), self.chunks):
            for selected in combinations(chunk, len(chunk) - self.chunk_errors):
                is_selected = np.isin(np.arange(self.symbols), selected)
                masks.append(
                    np.packbits(is_selected, bitorder="little").view("<i8").tolist()
                )
        return masks
