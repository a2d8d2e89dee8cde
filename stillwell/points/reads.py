"""Read-only queries over stored points."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    max_by,
    min_by,
    when,
)

from stillwell.functions.text import first_matching_label
from stillwell.functions.times import wall_clock
from stillwell.operators.joins import join_lookup
from stillwell.operators.pruning import build_key_filter


def read_range(
    points: DataFrame,
    series: DataFrame | Sequence[str],
    after: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Return the points of the given series, strictly between two optional wall-clock times.

    Args:
        series: A short list of keys, or a DataFrame of any size with a ``series_id`` column. In both cases the filter
            is pushed down to the Parquet scan, which skips the row groups and pages of other series.
    """
    if after is not None:
        points = points.filter(col("ts") > wall_clock(after))
    if before is not None:
        points = points.filter(col("ts") < wall_clock(before))
    if not isinstance(series, DataFrame):
        return points.filter(col("series_id").isin(list(series)))
    key_filter = build_key_filter(series, "series_id")
    pruned_points = points.filter(key_filter.condition)
    if key_filter.exact:
        return pruned_points
    return join_lookup(
        pruned_points, series.select("series_id").distinct(), ["series_id"], "left_semi"
    )


def latest_timestamps(points: DataFrame) -> DataFrame:
    """Return the latest timestamp of each series as ``end_ts``."""
    return points.groupBy("series_id").agg(F.max("ts").alias("end_ts"))


def first_and_last_points(points: DataFrame) -> DataFrame:
    """Return the first point, last point and point count of each series."""
    return points.groupBy("series_id").agg(
        F.min("ts").alias("start_ts"),
        min_by("value", "ts").alias("start_value"),
        F.max("ts").alias("end_ts"),
        max_by("value", "ts").alias("end_value"),
        count("*").alias("points"),
    )


def nullify_no_data(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all points, replacing each series' catalogued no-data values with null."""
    sentinel_values = catalog.groupBy("series_id").agg(
        collect_set("no_data_value").alias("no_data_values")
    )
    is_no_data = array_contains("no_data_values", col("value"))
    return join_lookup(points, sentinel_values, ["series_id"], "left").select(
        "series_id",
        "ts",
        when(is_no_data, None).otherwise(col("value")).alias("value"),
        "utc_offset",
        col("no_data_values").isNotNull().alias("catalogued"),
    )


def freshness(
    catalog: DataFrame,
    series_ends: DataFrame,
    now: datetime,
    stale_after: timedelta = timedelta(7),
) -> DataFrame:
    """Classify each active series as ``fresh``, ``stale``, ``never`` loaded or blocked by a ``future`` timestamp.

    A future-dated point blocks a series because every incremental sync resumes after the latest stored timestamp.
    """
    active_series = (
        catalog.filter((col("is_active") == 1) & col("series_id").isNotNull())
        .groupBy("series_id")
        .agg(F.max("date_last_updated").alias("source_updated"))
    )
    end_ts = col("end_ts")
    source_updated = col("source_updated")
    status = first_matching_label(
        {
            "never": end_ts.isNull(),
            "future": end_ts > wall_clock(now),
            "fresh": end_ts >= wall_clock(now - stale_after),
        },
        "stale",
    )
    is_behind_source = source_updated.isNotNull() & (
        end_ts.isNull() | (end_ts < source_updated)
    )
    return active_series.join(series_ends, "series_id", "left").select(
        "series_id",
        "end_ts",
        status.alias("freshness"),
        "source_updated",
        is_behind_source.alias("behind"),
    )
