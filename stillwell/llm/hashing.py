"""Deterministic, platform-independent 64-bit hashes of words and word n-grams."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes. The result is empty if there are fewer than ``n`` words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        ngram_hashes = mix64(
            ngram_hashes * GOLDEN_GAMMA + word_hashes[offset : offset + num_ngrams]
        )
    return ngram_hashes
