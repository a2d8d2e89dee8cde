"""Detect outages, stuck sensors and spikes in measured points. Long series are partitioned into slices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from stillwell.analytics.measurements import SERIES_KEY, TOLERANCE
from stillwell.functions.numbers import median_of
from stillwell.functions.times import MICROS_PER_SECOND, epoch_micros
from stillwell.operators.joins import join_lookup
from stillwell.operators.quantiles import lower_median
from stillwell.operators.slices import (
    slice_window,
    with_neighbors,
    with_overlapping_slices,
)
from stillwell.storage.scratch import materialize


def find_gaps(points: DataFrame, factor: int = 3) -> DataFrame:
    """Find intervals between consecutive points that exceed ``factor`` times the median interval of their series."""
    intervals = materialize(
        with_overlapping_slices(
            points.select("series_id", "ts"), SERIES_KEY, "ts", reach=1
        )
        .withColumn("gap_start", lag("ts").over(slice_window(SERIES_KEY, "ts")))
        .filter(col("owned") & col("gap_start").isNotNull())
        .select("series_id", "gap_start", col("ts").alias("gap_end"))
        .withColumn(
            "step", epoch_micros(col("gap_end")) - epoch_micros(col("gap_start"))
        )
    )
    with_median = join_lookup(
        intervals, lower_median(intervals, SERIES_KEY, "step", "usual"), SERIES_KEY
    )
    return with_median.filter(col("step") > factor * col("usual")).select(
        "series_id",
        "gap_start",
        "gap_end",
        (col("step") / MICROS_PER_SECOND).alias("gap_seconds"),
        (col("usual") / MICROS_PER_SECOND).alias("usual_seconds"),
    )


def find_stuck_runs(points: DataFrame, min_points: int = 6) -> DataFrame:
    """Find maximal runs of at least ``min_points`` consecutive equal values, regardless of the time between points."""
    window = slice_window(SERIES_KEY, "ts")
    value = col("value")
    is_complete_run = col("opens") & col("closes")
    segments = (
        with_overlapping_slices(points, SERIES_KEY, "ts", reach=1)
        .withColumn("opens", ~value.eqNullSafe(lag(value).over(window)))
        .withColumn("closes", ~value.eqNullSafe(lead(value).over(window)))
        .filter(col("owned") & (~is_complete_run | lit(min_points <= 1)))
        .withColumn("piece", count_if("opens").over(window))
        .groupBy("series_id", "slice", "piece")
        .agg(
            *_run_aggregates("ts", "ts", lit(1)),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes")
        )
        .filter(~is_complete_run | (col("points") >= min_points))
    )

    # Only segments split at a slice boundary (at most two per slice) share a partition. Complete runs each get their own.
    segments = segments.withColumn(
        "whole_start", when(is_complete_run, col("run_start"))
    )
    merge_window = Window.partitionBy("series_id", "whole_start").orderBy("run_start")
    return (
        segments.withColumn("run", count_if("opens").over(merge_window))
        .groupBy("series_id", "whole_start", "run")
        .agg(*_run_aggregates("run_start", "run_end", col("points")))
        .filter(col("points") >= min_points)
        .drop("whole_start", "run")
    )


def find_spikes(
    points: DataFrame, half_window: int = 3, threshold: float = 6.0
) -> DataFrame:
    """Find points more than ``threshold`` median absolute deviations from the rolling median.

    The window covers the point and ``half_window`` points on either side, so the ends of a series are never flagged.
    """
    windowed_points, window_values = with_neighbors(
        points, SERIES_KEY, ["ts"], "value", half_window
    )
    value = col("value")
    median = col("local_median")
    mad = col("local_mad")
    # The inline generator blocks pushdown of the final filter, which would otherwise sort each window many times.
    return (
        windowed_points.filter(
            window_values[0].isNotNull() & window_values[-1].isNotNull()
        )
        .withColumn("local_median", median_of(window_values))
        .withColumn(
            "local_mad",
            median_of([F.abs(neighbor - median) for neighbor in window_values]),
        )
        .select(
            inline(
                array(struct("series_id", "ts", "value", "local_median", "local_mad"))
            )
        )
        .filter((mad > 0) & (F.abs(value - median) > threshold * mad + TOLERANCE))
    )


def _run_aggregates(start_col: str, end_col: str, point_count: Column) -> list[Column]:
    return [
        F.min(start_col).alias("run_start"),
        F.max(end_col).alias("run_end"),
        F.sum(point_count).alias("points"),
        F.min("value").alias("value"),
    ]
