"""Pack document pieces into training sequences with best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost, which is the sum of its pieces' squared lengths.
The two heuristics for choosing a feasible sequence follow Panigrahy et al., "Heuristics for Vector Bin Packing", 2011.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stillwell.llm.batches import ship_package
from stillwell.llm.staging import hint_shuffle_hash_if_small, stage


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the best-fit heuristic.

    Attributes:
        tokens: Sequence length in tokens.
        documents: Maximum number of pieces per sequence.
        attention: Maximum attention cost per sequence. Defaults to the cost of a single full-length piece.
        weights: Weights of tokens, documents and attention in the heuristic, each normalized by its capacity.
        criterion: ``norm`` selects the sequence with the smallest weighted residual norm after the piece is added.
            ``dot`` selects the one whose residual has the smallest weighted dot product with the piece's demand.
        pool_pieces: Target number of pieces packed together by one task. Each pool may leave one sequence underfilled.
    """

    tokens: int = 4096
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    criterion: Literal["norm", "dot"] = "norm"
    pool_pieces: int = 12_000

    @property
    def capacities(self) -> tuple[int, int, int]:
        return self.tokens, self.documents, self.attention or self.tokens**2


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece (a row with ``doc_id``, ``piece`` and ``length``).

    Pieces are hash-partitioned into pools, so every pool has the same length distribution regardless of input order,
    and neither a huge document nor a duplicate id causes skew. Each pool is packed by best-fit decreasing, using only
    the lengths. Ties are broken by that hash and in favor of the earlier sequence, so with distinct ids the result is
    independent of the input partitioning.

    Every row is assigned, including duplicates and rows with a null id. A null length counts as zero, and a piece that
    exceeds a capacity on its own fails the job. Other columns are passed through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Empty input returns no rows.
    """
    ship_package(pieces.sparkSession)
    indexed = stage(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("row_no"),
            coalesce("length", lit(0)).cast("long").alias("length"),
            xxhash64("doc_id", "piece").alias("lot"),
        )
    )
    num_pieces = indexed.count()
    num_pools = num_pieces // config.pool_pieces + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("lot", "ascending"), ("row_no", "ascending")]
        )
        local_ids, offsets = pack_best_fit(pool["length"].to_numpy(), config)
        sequence_ids = local_ids * num_pools + pool["pool"][0].as_py()
        return pa.table(
            {"row_no": pool["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Rows with a duplicate key would all hash to the same pool, so rehash them by row number to avoid skew.
    duplicate_keys = stage(indexed.groupBy("lot").count().filter(col("count") > 1))
    pool_hash = when(col("count").isNull(), col("lot")).otherwise(xxhash64("row_no"))
    assignments = (
        indexed.join(duplicate_keys, "lot", "left")
        .select(
            "row_no", "length", "lot", pmod(pool_hash, lit(num_pools)).alias("pool")
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "row_no long, sequence_id long, offset long")
    )
    return indexed.join(
        hint_shuffle_hash_if_small(assignments, num_pieces), "row_no"
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with their ``doc_ids`` and ``offsets``.

    Null and duplicate document ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence index and offset within that sequence."""
    capacity = np.array(config.capacities, np.int64)[:, None]
    scale = np.array(config.weights)[:, None] / capacity
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2])
    if (demands > capacity).any():
        raise ValueError(
            f"A piece of {lengths.max()} tokens fits no sequence; cut the documents shorter."
        )

    residual = np.repeat(capacity, len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i in range(len(lengths)):
        demand = demands[:, i : i + 1]
        feasible = np.flatnonzero((residual[:, :num_sequences] >= demand).all(axis=0))
        if len(feasible):
            scaled_residual = (residual.take(feasible, axis=1) - demand) * scale
            multiplier = {"norm": scaled_residual, "dot": demand * scale}[
                config.criterion
            ]
            selected = feasible[(scaled_residual * multiplier).sum(axis=0).argmin()]
        else:
            selected = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = selected, config.tokens - residual[0, selected]
        residual[:, selected] -= demand[:, 0]
    return sequence_ids, offsets
