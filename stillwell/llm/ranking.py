"""Top-k selection per group: incrementally within each task, then globally across tasks."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number

# Every task emits its top k for every group. These are first ranked in this many salt buckets, so no task gets a whole group.
PRESELECTION_BUCKETS = 64


class TopKAccumulator:
    """Tracks the ``keep`` highest scores for each group index, breaking ties by ascending id.

    Attributes:
        floors: The minimum score that can still enter each group's top k. It never decreases.
    """

    def __init__(self, min_scores: np.ndarray, keep: int):
        self.floors = min_scores.astype(np.int64)
        self._keep = keep
        self._offers = [np.empty((3, 0), np.int64)]
        self._unsettled = 0

    def offer(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(groups):
            self._offers.append(np.stack([groups, scores, ids]))
            self._unsettled += len(groups)
            if 8 * self._unsettled > self._keep * len(self.floors):
                self.settle()

    def settle(self) -> np.ndarray:
        """Prune the buffered candidates to the top k per group and return their groups, scores and ids."""
        candidates = np.concatenate(self._offers, axis=1)
        groups, scores, _ = candidates = candidates[
            :, np.lexsort((candidates[2], -candidates[1], candidates[0]))
        ]
        ranks = np.arange(len(groups)) - np.searchsorted(groups, groups) + 1
        self.floors[groups[ranks == self._keep]] = scores[ranks == self._keep]
        self._offers, self._unsettled = [candidates[:, ranks <= self._keep]], 0
        return self._offers[0]


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tie_breaker_col: str,
    keep: int,
) -> DataFrame:
    """Return the top ``keep`` rows per group by descending ``score_col``, with a 1-based ``rank``."""
    salt = pmod(F.hash(tie_breaker_col), lit(PRESELECTION_BUCKETS))
    for partition_cols in ([*group_cols, salt], group_cols):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                desc(score_col), tie_breaker_col
            )
        )
        df = df.withColumn("rank", rank).filter(col("rank") <= keep)
    return df
