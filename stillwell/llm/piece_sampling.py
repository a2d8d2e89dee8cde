"""SentencePiece encoding with sampled segmentations for subword regularization, and lossless decoding."""

from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from stillwell.llm.batches import map_arrow_slices
from stillwell.llm.columns import doc_id
from stillwell.llm.piece_lattice import PART_CHARS, PieceLattice

SMOOTHING = 0.3

# Above this exponent, the ratio of two forward sums could overflow or underflow.
MAX_SMOOTHING = 2.0


def sample_pieces(
    docs: DataFrame, model_path: str, smoothing: float = SMOOTHING, seed: int = 0
) -> DataFrame:
    """Return each ``doc_id`` with the ``ids`` of one segmentation of its text, sampled from the full lattice.

    Sampling uses forward filtering and backward sampling. Random numbers are derived from ``seed``, the ``doc_id`` and
    the position in the text, so results are stable across partitionings and task retries. Use a new seed per epoch.

    Texts are not normalized, and characters without a piece, such as the model's own space marker, use byte fallback.
    A null text returns null and an empty text returns no ids. Duplicate rows get identical ids, and a null id is
    treated like any other key. Other columns are ignored, and empty input returns no rows. Very long texts are sampled
    in chunks. Only a run with no safe split point, such as one repeated letter, must be held in memory in full, at
    about 200 bytes per character.

    Args:
        model_path: Path to a SentencePiece model with byte fallback. It only needs to exist on the driver.
        smoothing: 0 samples segmentations uniformly, and 1 follows the model's probabilities.
    """
    if not 0 <= smoothing <= MAX_SMOOTHING:
        raise ValueError(f"The smoothing must be between 0 and {MAX_SMOOTHING}.")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        ids = _load_lattice(broadcast_model.value, smoothing).sample(
            batch["text"].fill_null("").to_pylist(), seeds
        )
        return batch["doc_id"], pc.if_else(batch["text"].is_valid(), ids, None)

    row_seed = xxhash64(doc_id(), lit(seed).cast("long"))
    texts = docs.select(
        doc_id(), make_valid_utf8("text").alias("text"), row_seed.alias("seed")
    )
    return map_arrow_slices(
        texts, encode_batch, "doc_id long, ids array<int>", slice_bytes=PART_CHARS
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, which is null if ``ids`` is null or contains a null."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_batch(batch: pa.RecordBatch) -> Sequence:
        return (
            batch["doc_id"],
            batch["ids"],
            _load_lattice(broadcast_model.value, SMOOTHING).decode(batch["ids"]),
        )

    rows = encoded.select(doc_id(), col("ids").cast("array<int>"))
    return map_arrow_slices(
        rows, decode_batch, "doc_id long, ids array<int>, text string"
    )


@lru_cache(maxsize=2)
def _load_lattice(model: bytes, smoothing: float) -> PieceLattice:
    return PieceLattice(model, smoothing)
