"""Estimate plausible value ranges by iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    avg,
    col,
    collect_list,
    inline,
    lit,
    size,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from stillwell.analytics.measurements import SERIES_KEY, TOLERANCE
from stillwell.operators.joins import join_lookup, union_all
from stillwell.storage.scratch import materialize

# Series with up to this many points are clipped as a single array of at most half a megabyte.
SHORT_SERIES_MAX_POINTS = 65_536

_RANGE_COLUMNS = ("series_id", "rounds", "kept", "low", "high", "mean_value")


def compute_sigma_clipped_ranges(
    points: DataFrame,
    sigmas: float = 3.0,
    max_passes: int = 10,
    short_series: int = SHORT_SERIES_MAX_POINTS,
) -> DataFrame:
    """Return the value range and mean of each series after clipping converges or reaches ``max_passes``.

    Each pass removes values more than ``sigmas`` population standard deviations from the mean of the remaining values.
    Short series need a single shuffle for all passes. Long series are never collected into arrays: they are
    materialized once, and each pass aggregates that copy.
    """
    values = points.select("series_id", "value")
    initial_stats = materialize(_aggregate_series_stats(values, passes=0))
    unconverged = initial_stats.filter(_has_outliers(sigmas))
    is_short = col("kept") <= short_series

    short_values = join_lookup(
        values, unconverged.filter(is_short).select(SERIES_KEY), SERIES_KEY, "left_semi"
    )
    range_dfs = [
        initial_stats.filter(~_has_outliers(sigmas)),
        _clip_as_arrays(short_values, sigmas, max_passes),
        *_clip_by_aggregation(
            values, unconverged.filter(~is_short), sigmas, max_passes
        ),
    ]
    ranges = union_all(df.select(*_RANGE_COLUMNS) for df in range_dfs)
    return ranges.join(
        initial_stats.select("series_id", col("kept").alias("total")), SERIES_KEY
    ).select(
        "series_id",
        "rounds",
        "kept",
        (col("total") - col("kept")).alias("removed"),
        "low",
        "high",
        "mean_value",
    )


def _is_within_sigmas(
    value: Column, mean: Column, stddev: Column, sigmas: float
) -> Column:
    return F.abs(value - mean) <= sigmas * stddev + TOLERANCE


def _has_outliers(sigmas: float) -> Column:
    """Return whether the next pass would remove any value. Only the minimum and maximum need to be checked."""
    low = col("low")
    high = col("high")
    mean = col("mean_value")
    stddev = col("deviation")
    return (low < high) & ~(
        _is_within_sigmas(low, mean, stddev, sigmas)
        & _is_within_sigmas(high, mean, stddev, sigmas)
    )


def _aggregate_series_stats(values: DataFrame, passes: int) -> DataFrame:
    return values.groupBy(SERIES_KEY).agg(
        lit(passes).alias("rounds"),
        F.count("*").alias("kept"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("deviation"),
    )


def _clip_by_aggregation(
    values: DataFrame, stats: DataFrame, sigmas: float, max_passes: int
) -> list[DataFrame]:
    """Clip long series with one aggregation per pass.

    The remaining values always form an interval, so the only state between passes is one row of statistics per series.
    """
    value = col("value")
    is_inlier = value.between(col("low"), col("high")) & _is_within_sigmas(
        value, col("mean_value"), col("deviation"), sigmas
    )
    if stats.isEmpty():
        return []
    values = materialize(
        join_lookup(values, stats.select(SERIES_KEY), SERIES_KEY, "left_semi")
    )
    converged_dfs = []
    for passes in range(1, max_passes + 1):
        if stats.isEmpty():
            break
        stats = materialize(
            _aggregate_series_stats(
                join_lookup(values, stats, SERIES_KEY).filter(is_inlier), passes
            )
        )
        converged_dfs.append(stats.filter(~_has_outliers(sigmas)))
        stats = stats.filter(_has_outliers(sigmas))
    return [*converged_dfs, stats]


def _clip_array(values: Column, sigmas: float) -> Column:
    """Apply one clipping pass to an array.

    ``finish`` binds each sum to a lambda variable, so the sum is not recomputed for every element.
    """
    count = size(values)

    def clip_around_mean(mean: Column) -> Column:
        def filter_inliers(sum_squares: Column) -> Column:
            return F.filter(
                values,
                lambda value: _is_within_sigmas(
                    value, mean, sqrt(sum_squares / count), sigmas
                ),
            )

        def add_squared_deviation(acc: Column, value: Column) -> Column:
            return acc + (value - mean) * (value - mean)

        return aggregate(values, lit(0.0), add_squared_deviation, finish=filter_inliers)

    return aggregate(
        values, lit(0.0), _add, finish=lambda total: clip_around_mean(total / count)
    )


def _add(total: Column, value: Column) -> Column:
    return total + value


def _clip_as_arrays(values: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    """Collect each series into an array and clip it until a pass removes nothing or ``max_passes`` is reached."""

    def apply_pass(state: Column, _: Column) -> Column:
        has_changed = size(state.kept) < state.size_before
        next_state = struct(
            _clip_array(state.kept, sigmas).alias("kept"),
            size(state.kept).alias("size_before"),
            (state.passes + 1).alias("passes"),
        )
        return when(has_changed, next_state).otherwise(state)

    series_arrays = values.groupBy(SERIES_KEY).agg(collect_list("value").alias("kept"))
    initial_state = struct(
        "kept", (size("kept") + 1).alias("size_before"), lit(0).alias("passes")
    )
    final_state = aggregate(array_repeat(lit(0), max_passes), initial_state, apply_pass)
    last_pass_was_noop = (size("kept") == col("size_before")).cast("int")
    return series_arrays.select("series_id", inline(array(final_state))).select(
        "series_id",
        (col("passes") - last_pass_was_noop).alias("rounds"),
        array_min("kept").alias("low"),
        array_max("kept").alias("high"),
        (aggregate("kept", lit(0.0), _add) / size("kept")).alias("mean_value"),
        size("kept").cast("long").alias("kept"),
    )
