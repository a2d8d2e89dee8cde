"""Hilbert curve indexing in any number of dimensions (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return a Hilbert sort key, as bytes, for each row of grid coordinates below ``2**bits`` (at most 256)."""
    axes = coords.T.astype(np.uint8)
    levels = [
        (np.uint8(level), np.uint8((1 << level) - 1))
        for level in range(bits - 1, 0, -1)
    ]
    # From the most significant bit down, transform the lower bits into the orientation of the enclosing sub-cube.
    for level, low_mask in levels:
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # Interleaving the bits level by level now gives the Gray code of the Hilbert index.
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
