"""Exact quantiles per group.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory. This module instead counts
equal values before the shuffle and ranks the counts within each slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, shiftright, when

from stillwell.operators.slices import slice_window, with_slices


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the distinct values of each group with their frequency and rank.

    ``copies`` is the frequency and ``below`` is the number of rows with a smaller value. ``total`` and ``mean`` are
    the group's row count and mean.
    """
    counts = (
        with_slices(df.select(*keys, value_col), keys, value_col)
        .groupBy(*keys, "slice", value_col)
        .count()
    )
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    cumulative_window = slice_window(keys, value_col).rowsBetween(*cumulative_frame)
    group_window = Window.partitionBy(*keys)
    offsets = (
        counts.groupBy(*keys, "slice")
        .agg(
            F.sum("count").alias("size"),
            F.sum(col(value_col).cast("double") * col("count")).alias("sum"),
        )
        .select(
            *keys,
            "slice",
            (F.sum("size").over(group_window.orderBy("slice")) - col("size")).alias(
                "offset"
            ),
            F.sum("size").over(group_window).alias("total"),
            (F.sum("sum").over(group_window) / F.sum("size").over(group_window)).alias(
                "mean"
            ),
        )
    )
    count_below = col("offset") + F.sum("count").over(cumulative_window) - col("count")
    return counts.join(offsets, [*keys, "slice"]).select(
        *keys,
        value_col,
        col("count").alias("copies"),
        count_below.alias("below"),
        "total",
        "mean",
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Return one row per group with any ``extra_aggs`` over its :func:`ranked_values` and each named quantile.

    Quantile p of n sorted values is at zero-based position p*(n-1), with linear interpolation.
    """
    aggs = list(extra_aggs)
    for name, probability in quantiles.items():
        position = (col("total") - 1) * probability
        lower = _value_at(value_col, floor(position))
        upper = _value_at(value_col, ceil(position))
        aggs.append(
            (lower + (position - floor(position)) * (upper - lower)).alias(name)
        )
    return (
        ranked_values(df, keys, value_col)
        .groupBy(*keys, "total")
        .agg(*aggs)
        .drop("total")
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median as ``output_col``, using the lower of the two middle values for even counts."""
    median_position = shiftright(col("total") - 1, 1)
    return (
        ranked_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(_value_at(value_col, median_position).alias(output_col))
    )


def _value_at(value_col: str, position: Column) -> Column:
    return F.max(when(col("below") <= position, col(value_col)))
