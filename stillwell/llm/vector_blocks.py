"""Labelled integer vectors, stored in Parquet blocks in Hilbert curve order and searched by inner product.

Each block is one row group and has a zone map: the min and max of each dimension. Interval arithmetic on that bounding
box bounds an anchor's scores in the block, so a block is read only for the score windows that overlap these bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    greatest,
    monotonically_increasing_id,
    percentile_approx,
    size,
    when,
)

from stillwell.llm.batches import map_arrow_slices, map_tasks
from stillwell.llm.hilbert import hilbert_keys
from stillwell.llm.ranking import TopKAccumulator, top_k_per_group
from stillwell.llm.staging import stage
from stillwell.operators.pruning import build_key_filter

CURVE_BITS = 6

# Exclusive upper bound on scores, guaranteed by keeping every vector's squared norm below it.
SCORE_LIMIT = 1 << 62

# Number of scores a task holds in memory at once.
TILE_SCORES = 1 << 18

_VECTORS_SCHEMA = "ids binary, labels binary, components binary"


@dataclass(frozen=True)
class VectorBatch:
    """A batch of vectors, each with an id, a label and one row of the ``components`` matrix."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch | pa.Table) -> VectorBatch:
        components = np.frombuffer(
            b"".join(batch["components"].to_pylist()), np.int32
        ).reshape(len(batch), -1)
        return cls(batch["id"].to_numpy(), batch["label"].to_numpy(), components)

    @classmethod
    def of_block(cls, block: dict) -> VectorBatch:
        ids, labels = (
            np.frombuffer(block[name], np.int64) for name in ("ids", "labels")
        )
        return cls(
            ids,
            labels,
            np.frombuffer(block["components"], np.int32).reshape(len(ids), -1),
        )

    @cached_property
    def doubles(self) -> np.ndarray:
        return self.components.astype(np.float64)

    @cached_property
    def magnitudes(self) -> np.ndarray:
        return np.abs(self.doubles)

    @cached_property
    def longest(self) -> float:
        return np.linalg.norm(self.doubles, axis=1).max()

    def scores(
        self, indices: np.ndarray, other: VectorBatch, same_label: bool
    ) -> np.ndarray:
        """Compute the exact inner products of the rows at ``indices`` with the rows of ``other``.

        With ``same_label``, only pairs with equal labels and different ids are eligible; otherwise only pairs with
        different labels are. Ineligible pairs get a sentinel below any valid score.
        """
        if self.longest * other.longest < 2**52:
            products = (self.doubles[indices] @ other.doubles.T).astype(np.int64)
        else:
            products = self.components[indices].astype(
                np.int64
            ) @ other.components.T.astype(np.int64)
        label_eq = self.labels[indices, None] == other.labels
        products[
            (
                ~label_eq | (self.ids[indices, None] == other.ids)
                if same_label
                else label_eq
            )
        ] = (-SCORE_LIMIT - 1)
        return products


@dataclass(frozen=True)
class ScoreWindows:
    """Range queries for the rows whose score against an anchor is between ``lows`` and ``highs``, inclusive.

    Attributes:
        owners: The index in ``anchors`` of each window's anchor, in ascending order.
    """

    anchors: VectorBatch
    owners: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool

    def reaching(self, block: dict, floors: np.ndarray) -> np.ndarray:
        """Return the indices of the windows that the block's zone map cannot prune, with ``floors`` as lower bounds."""
        mins, maxs = (
            np.frombuffer(block["zone_map"], np.int32).reshape(2, -1).astype(np.float64)
        )
        rounding_margin = 1e-9 * np.maximum(-mins, maxs)
        center = (self.anchors.doubles @ ((mins + maxs) / 2))[self.owners]
        radius = (self.anchors.magnitudes @ ((maxs - mins) / 2 + rounding_margin))[
            self.owners
        ]
        return np.flatnonzero(
            (center + radius >= floors)
            & (center - radius <= self.highs)
            & (floors <= self.highs)
        )


def write_blocks(df: DataFrame, scale: int, block_rows: int) -> DataFrame:
    """Stage rows of ``id``, ``label``, ``vector`` and ``is_anchor`` as blocks, quantizing each x to floor(scale * x).

    Shorter vectors are zero-padded. Vectors with a null or non-finite component, or a norm too large for
    ``SCORE_LIMIT``, are dropped. Identical vectors are sorted by id, so many duplicates spread across blocks and tasks.
    """
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    p90_max_abs = percentile_approx(when(max_abs < math.inf, max_abs), 0.9, 100)
    num_dims, radius = (
        stat or 1 for stat in df.agg(F.max(size("vector")), p90_max_abs).first()
    )

    def encode_vectors(batch: pa.RecordBatch) -> Sequence:
        values = np.zeros((len(batch), num_dims))
        is_present = (
            np.arange(num_dims) < batch["vector"].value_lengths().to_numpy()[:, None]
        )
        values[is_present] = pc.fill_null(
            batch["vector"].flatten(), math.nan
        ).to_numpy()
        with np.errstate(over="ignore"):
            quantized = np.floor(values * scale)
            is_valid = np.square(quantized).sum(axis=1) < SCORE_LIMIT * (1 - 1e-9)
        cells = (
            (values[is_valid].clip(-radius, radius) / radius + 1)
            * (2**CURVE_BITS - 1)
            / 2
        )
        keys = hilbert_keys(cells.round(), CURVE_BITS)
        components = quantized[is_valid].astype(np.int32)
        valid = batch.drop_columns("vector").filter(pa.array(is_valid))
        return (
            valid["id"],
            valid["label"],
            valid["is_anchor"],
            _as_binary(keys),
            _as_binary(components),
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for chunk in (
                batch.slice(start, block_rows)
                for start in range(0, len(batch), block_rows)
            ):
                block, is_anchor = VectorBatch.of_rows(chunk), chunk[
                    "is_anchor"
                ].to_numpy(zero_copy_only=False)
                zone_map = np.stack(
                    [block.components.min(axis=0), block.components.max(axis=0)]
                )
                yield [
                    [arr.tobytes()]
                    for arr in (
                        block.ids,
                        block.labels,
                        block.components,
                        is_anchor,
                        zone_map,
                    )
                ]

    keyed = map_arrow_slices(
        df,
        encode_vectors,
        "id long, label long, is_anchor boolean, key binary, components binary",
    )
    ordered = keyed.orderBy("key", "id").drop("key")
    blocks = map_tasks(
        ordered,
        pack_blocks,
        f"{_VECTORS_SCHEMA}, is_anchor binary, zone_map binary",
        slice_bytes=64 << 20,
    )
    numbered = blocks.withColumn("block", monotonically_increasing_id())
    return stage(
        numbered,
        {"parquet.block.row.count.limit": 1, "parquet.enable.dictionary": False},
    )


def select_anchors(blocks: DataFrame, k: int) -> DataFrame:
    """Return each anchor's ``place`` (a unique index), ``id``, ``label``, ``components`` and score ``floor``.

    The floor is a lower bound on the anchor's ``k``-th best same-label score. It is computed from the anchor's own
    block and lets the search prune other blocks from the start.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for record in _iter_blocks(batches):
            block = VectorBatch.of_block(record)
            indices = np.flatnonzero(np.frombuffer(record["is_anchor"], bool))
            padding = np.full((len(indices), k), -SCORE_LIMIT)
            floors = np.sort(
                np.hstack([padding, block.scores(indices, block, same_label=True)])
            )[:, -k]
            yield block.ids[indices], block.labels[indices], _as_binary(
                block.components[indices]
            ), floors

    anchors = map_tasks(
        blocks, extract_anchors, "id long, label long, components binary, floor long"
    )
    return stage(anchors.withColumn("place", monotonically_increasing_id()))


def search_windows(blocks: DataFrame, windows: ScoreWindows, k: int) -> DataFrame:
    """Return the top ``k`` rows per ``window`` with their ``id``, ``score`` and ``rank``. Ties go to the smallest id.

    Within a task, a window's lower bound rises to its ``k``-th best score so far, which prunes further blocks.
    """
    windows_bc = blocks.sparkSession.sparkContext.broadcast(windows)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        top_k = TopKAccumulator(windows_bc.value.lows, k)
        for record in _iter_blocks(batches):
            _search_block(record, windows_bc.value, top_k)
        yield top_k.settle()

    candidates = map_tasks(
        prune_blocks(blocks, windows_bc),
        search_partition,
        "window long, score long, id long",
    )
    return top_k_per_group(candidates, ["window"], "score", "id", k)


def prune_blocks(blocks: DataFrame, windows: Broadcast[ScoreWindows]) -> DataFrame:
    """Filter to the blocks that any window may match, using only zone maps. The scan skips the other row groups."""

    def select_block_ids(batch: pa.RecordBatch) -> Sequence:
        return [
            [
                row["block"]
                for row in batch.to_pylist()
                if len(windows.value.reaching(row, windows.value.lows))
            ]
        ]

    block_ids = map_arrow_slices(
        blocks.select("block", "zone_map"), select_block_ids, "block long"
    )
    return blocks.filter(build_key_filter(stage(block_ids), "block").condition)


def _search_block(record: dict, windows: ScoreWindows, top_k: TopKAccumulator) -> None:
    block = VectorBatch.of_block(record)
    active_windows = windows.reaching(record, top_k.floors)
    tile_size = max(TILE_SCORES // len(block.ids), 1)
    for tile in (
        active_windows[start : start + tile_size]
        for start in range(0, len(active_windows), tile_size)
    ):
        anchor_indices, inverse = np.unique(windows.owners[tile], return_inverse=True)
        scores = windows.anchors.scores(anchor_indices, block, windows.same_label)[
            inverse
        ]
        rows, columns = np.nonzero(
            (scores >= top_k.floors[tile, None]) & (scores <= windows.highs[tile, None])
        )
        top_k.offer(tile[rows], scores[rows, columns], block.ids[columns])


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (block for batch in batches for block in batch.to_pylist())


def _as_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one element of an Arrow binary array."""
    arrow_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffer = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(arrow_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )
