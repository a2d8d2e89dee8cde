"""Skew-resistant ordered windows over groups of any size.

A window partitioned by series sends an entire series to one task. This module splits large groups into slices of
roughly equal row counts, so a window can be partitioned by group and ``slice``. Slice boundaries are sampled from each
group's own rows, so they stay balanced even if timestamps are skewed. Sampling only affects load balancing, not results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    get,
    greatest,
    lead,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from stillwell.functions.numbers import floor_div
from stillwell.operators.joins import join_lookup, shuffle_partitions
from stillwell.storage.scratch import materialize_with_metrics

# Session config key for the target number of rows per slice.
SLICE_ROWS_SETTING = "spark.stillwell.sliceRows"
DEFAULT_SLICE_ROWS = 32_768

SAMPLES_PER_SLICE = 32

# A table is limited to this many slices per shuffle partition, or ``MIN_SLICE_LIMIT`` in total if that is larger.
# Past the limit the slices grow, so the sample size scales with the task count rather than the row count.
SLICES_PER_TASK = 8
MIN_SLICE_LIMIT = 16_384

_STORED_ROW_BYTES = 4
_UNKNOWN_SIZE = 2**63 - 1


def slice_window(keys: Sequence[str], *order_cols: str | Column) -> WindowSpec:
    """Return an ordered window partitioned by the group keys and ``slice``."""
    return Window.partitionBy(*keys, "slice").orderBy(*order_cols)


def with_slices(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``slice``, non-decreasing in ``order_col`` within each group. Key and order columns must not be null."""
    return with_overlapping_slices(df, keys, order_col, reach=0).drop("owned")


def with_overlapping_slices(
    df: DataFrame, keys: Sequence[str], order_col: str, reach: int
) -> DataFrame:
    """Add ``slice`` and ``owned``, replicating rows near a slice boundary into the adjacent slice.

    Every row is ``owned`` by exactly one slice, which also contains its ``reach`` preceding and following rows,
    because rows at most ``reach`` apart have at most ``reach`` sampled rows between them. Filter on ``owned`` after
    the window has been evaluated.
    """
    rank = col("sample_rank")
    first_slice = floor_div(greatest(rank - reach, lit(0)), SAMPLES_PER_SLICE)
    last_slice = floor_div(rank + reach, SAMPLES_PER_SLICE)
    # The explode also stops slice filters from being pushed into the binary search, which would bloat their expressions.
    return (
        _with_sample_rank(df, keys, order_col)
        .withColumn("slice", explode(sequence(first_slice, last_slice)))
        .select(
            *df.columns,
            "slice",
            (col("slice") == floor_div(rank, SAMPLES_PER_SLICE)).alias("owned"),
        )
    )


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    reach: int,
) -> tuple[DataFrame, list[Column]]:
    """Add lag and lead columns of ``value_col`` for offsets up to ``reach``, null beyond the group's boundaries.

    Returns:
        The DataFrame and its 2 * ``reach`` + 1 new columns in offset order, with the current row's value in the middle.
    """
    window = slice_window(keys, *order_cols)
    neighbors = {
        f"neighbor_{reach + offset}": lead(value_col, offset).over(window)
        for offset in range(-reach, reach + 1)
    }
    sliced = with_overlapping_slices(df, keys, order_cols[0], reach).withColumns(
        neighbors
    )
    return sliced.filter("owned").drop("slice", "owned"), [
        col(name) for name in neighbors
    ]


def _with_sample_rank(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``sample_rank``, the number of the group's sampled values at or below the row's value (0 in small groups)."""
    spark = df.sparkSession
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    max_slices = max(SLICES_PER_TASK * shuffle_partitions(spark), MIN_SLICE_LIMIT)
    rows_per_slice = max(rows_per_slice, _estimate_row_count(df) // max_slices)
    samples, metrics = materialize_with_metrics(
        df.filter(
            pmod(
                xxhash64(*keys, order_col),
                lit(max(rows_per_slice // SAMPLES_PER_SLICE, 1)),
            )
            == 0
        )
        .groupBy(*keys)
        .agg(sort_array(collect_set(order_col)).alias("samples"))
        .filter(size("samples") >= SAMPLES_PER_SLICE),
        longest=F.max(size("samples")),
    )
    if metrics["longest"] is None:
        return df.withColumn("sample_rank", lit(0))

    # Unroll the binary search so it stays in generated code and the sample array is never copied into each row.
    ranked = join_lookup(df, samples, keys, "left").withColumn("sample_rank", lit(0))
    for bit in reversed(range(metrics["longest"].bit_length())):
        candidate_rank = col("sample_rank") + 2**bit
        should_advance = get("samples", candidate_rank - 1) <= col(order_col)
        ranked = ranked.withColumn(
            "sample_rank",
            when(should_advance, candidate_rank).otherwise(col("sample_rank")),
        )
    return ranked.drop("samples")


def _estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count from source file sizes to avoid a scan. Fall back to ``count()`` if the size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return size_bytes // _STORED_ROW_BYTES if size_bytes < _UNKNOWN_SIZE else df.count()
