"""Hard negative mining for contrastive training: triplets whose negative scores a bounded margin below the positive."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    percentile_approx,
)

from stillwell.llm.staging import stage_all
from stillwell.llm.vector_blocks import (
    SCORE_LIMIT,
    VectorBatch,
    ScoreWindows,
    select_anchors,
    search_windows,
    write_blocks,
)

# Approximate size of the anchor batch broadcast for one pass over the blocks, and the overhead counted per anchor.
WAVE_BYTES = 8 << 20
BYTES_PER_ANCHOR = 256

_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class MiningConfig:
    """Triplet mining parameters.

    Attributes:
        scale: Each component x is quantized to floor(scale * x), so scores are integers, identical across machines.
        positives: Number of top-scoring same-label rows paired with each anchor.
        negatives: Number of different-label rows selected for each anchor-positive pair.
        least_percent: Minimum negative score, as a percentage of the positive score. Easier negatives add no signal.
        most_percent: Maximum negative score, as a percentage of the positive score. Rows above it are likely
            mislabeled positives.
        block_rows: Number of vectors per zone map. Affects performance only.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    block_rows: int = 512


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the exact top negatives within the score window of each anchor-positive pair.

    ``embeddings`` must have ``vec_id``, ``embedding`` and an integer ``label``. Results are ranked by descending inner
    product, with ties broken by ascending id. The vectors are shuffled once, into blocks ordered along a Hilbert curve.
    Each batch of anchors then reads the blocks that overlap its score windows, first for positives, then for negatives.

    A row is excluded if its id, label or vector is null, if a component is null or not finite, or if its norm is large
    enough for scores to overflow. Shorter vectors, including empty ones, are zero-padded. Duplicate rows count
    separately, but are never positives for their own id. A positive with a score below zero has an empty window, and
    empty input returns no rows. Other columns are ignored.

    Returns:
        ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    vectors_df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("label").cast("long"),
        col("embedding").alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    blocks = write_blocks(vectors_df.dropna(), config.scale, config.block_rows)
    batches = _batch_anchors(select_anchors(blocks, config.positives))
    return stage_all(
        embeddings.sparkSession,
        (_mine_batch(blocks, batch, config) for batch in batches),
        _TRIPLET_SCHEMA,
    )


def _batch_anchors(anchors: DataFrame) -> Iterator[pa.Table]:
    """Batch anchors by position on the Hilbert curve, so that each batch reads few blocks."""
    if not (
        total_bytes := anchors.agg(
            F.sum(length("components") + BYTES_PER_ANCHOR)
        ).first()[0]
    ):
        return
    num_batches = math.ceil(total_bytes / WAVE_BYTES)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = anchors.agg(
        percentile_approx("place", quantiles, 10 * num_batches)
    ).first()[0]
    for prev_upper, upper in pairwise([-1, *sorted(set(upper_bounds))]):
        yield anchors.filter(col("place").between(prev_upper + 1, upper)).toArrow()


def _mine_batch(blocks: DataFrame, batch: pa.Table, config: MiningConfig) -> DataFrame:
    anchors = VectorBatch.of_rows(batch)
    max_scores = np.full(len(batch), SCORE_LIMIT)
    pos_windows = ScoreWindows(
        anchors,
        np.arange(len(batch)),
        batch["floor"].to_numpy(),
        max_scores,
        same_label=True,
    )
    positives = (
        search_windows(blocks, pos_windows, config.positives)
        .toArrow()
        .sort_by("window")
    )

    anchor_idx = positives["window"].to_numpy()
    scores = positives["score"].to_numpy().astype(object)
    lower = -(-scores * config.least_percent // 100)
    upper = scores * config.most_percent // 100
    bounds = [
        bound.clip(-SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)
        for bound in (lower, upper)
    ]
    negatives = search_windows(
        blocks,
        ScoreWindows(anchors, anchor_idx, *bounds, same_label=False),
        config.negatives,
    )

    pairs = pa.table(
        {
            "window": np.arange(len(anchor_idx)),
            "anchor_id": anchors.ids[anchor_idx],
            "positive_id": positives["id"],
            "positive_score": positives["score"],
        }
    )
    renamed_df = negatives.withColumnsRenamed(
        {"id": "negative_id", "score": "negative_score"}
    )
    return renamed_df.join(
        broadcast(blocks.sparkSession.createDataFrame(pairs)), "window"
    )
