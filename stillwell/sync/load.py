"""Load readings into the point store."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from stillwell.operators.joins import union_all
from stillwell.points.store import CHANGES_SCHEMA, POINT_KEY, MergeResult, PointStore
from stillwell.schemas import POINTS_SCHEMA, conform_to_schema
from stillwell.storage.scratch import materialize
from stillwell.sync.cleaning import is_clean
from stillwell.sync.intake import (
    IngestSource,
    is_eligible_for_load,
    is_after_series_end,
    compute_watermarks,
    reject_future_readings,
)

COUNT_COLUMNS = (
    "source_rows",
    "rows_dropped",
    "rows_before_mark",
    "rows_loaded",
    "points_written",
)


@dataclass(frozen=True)
class LoadResult:
    """Per-series metrics and changed points from a load.

    Attributes:
        series: One row per listed series with the ``COUNT_COLUMNS`` for the rows read, the store's ``end_ts`` after
            the load, and ``failed``, which is true if an expected point is missing when the store is read back.
        changes: The points that were inserted or updated.
    """

    series: DataFrame
    changes: DataFrame


def load_new(
    store: PointStore,
    intakes: Sequence[IngestSource],
    lookback: timedelta = timedelta(0),
    count_history: bool = True,
    future_after: datetime | None = None,
) -> LoadResult:
    """Incrementally load the readings at or after each series' watermark.

    The batch is computed once. The watermarks identify most points as new, so only the rest are looked up in the store.

    Args:
        lookback: How far before its watermark to re-read each series. Required to pick up backfills and corrections.
        count_history: Include readings before the watermarks in the counts. A database counts these itself, while
            Parquet exports need a ledger or a full scan. If False, the cost scales with the new readings only.
        future_after: Drop the readings after this wall-clock time.
    """
    watermarks = compute_watermarks(store.ends(), lookback)
    readings = union_all(
        source.readings(watermarks, count_history) for source in intakes
    )
    batch = materialize(
        settle(
            reject_future_readings(readings, future_after),
            is_new=is_after_series_end(lookback),
        )
    )
    overlapping_points = materialize(points_of(batch.filter(~col("is_new"))))
    merge_result = store.merge(
        overlapping_points, known_new=points_of(batch.filter("is_new"))
    )
    return _build_load_result(
        MergeResult(batch, merge_result.changes, merge_result.failed), intakes, store
    )


def load_all(
    store: PointStore, intakes: Sequence[IngestSource], key: Sequence[str] = POINT_KEY
) -> LoadResult:
    """Upsert every clean reading into the store, ignoring watermarks."""
    return _build_load_result(
        store.merge(
            settle(union_all(source.readings() for source in intakes), key), key
        ),
        intakes,
        store,
    )


def load_afresh(
    store: PointStore,
    intakes: Sequence[IngestSource],
    future_after: datetime | None = None,
) -> LoadResult:
    """Overwrite the store with the full history of the listed series."""
    batch = materialize(
        settle(
            reject_future_readings(
                union_all(source.readings() for source in intakes), future_after
            )
        )
    )
    store.replace(points_of(batch))
    inserted = conform_to_schema(
        points_of(batch).withColumn("change", lit("insert")), CHANGES_SCHEMA
    )
    expected_counts = inserted.groupBy("series_id").agg(count("*").alias("points"))
    failed_series = expected_counts.join(
        store.extents(), ["series_id", "points"], "left_anti"
    ).select("series_id")
    return _build_load_result(
        MergeResult(batch, inserted, failed_series), intakes, store
    )


def settle(
    readings: DataFrame, key: Sequence[str] = POINT_KEY, is_new: Column | None = None
) -> DataFrame:
    """Deduplicate readings into a batch with one row per point to write, keeping the value of the latest arrival.

    A series' rejected readings are aggregated into an extra row with a null ``ts``, as are those before its watermark.
    A single pass over the source therefore yields both the points and the counts.

    Args:
        is_new: A condition that is the same for all readings of a point. If given, it becomes the ``is_new`` column.
    """
    masked_columns = {
        name: when(col("due"), col(name))
        for name in ("ts", "value", "utc_offset", "arrival")
    }
    value_struct = struct(*[name for name in POINTS_SCHEMA.names if name not in key])
    # Null marks a rejected reading. Avoiding a separate flag column keeps the rows that Spark sorts narrow.
    is_new_if_clean = when(is_clean(), coalesce(lit(is_new), lit(False)))
    rows_dropped = when(col("is_new").isNull(), col("source_rows")).otherwise(0)
    batch = (
        readings.withColumns({"due": is_eligible_for_load(), "is_new": is_new_if_clean})
        .withColumns(masked_columns)
        .groupBy(*key, "is_new")
        .agg(
            max_by(value_struct, "arrival").alias("winner"),
            F.sum("copies").alias("source_rows"),
        )
        .select(
            *key,
            "winner.*",
            "source_rows",
            rows_dropped.alias("rows_dropped"),
            "is_new",
        )
    )
    return batch.drop("is_new") if is_new is None else batch


def points_of(batch: DataFrame) -> DataFrame:
    """Select the points from a :func:`settle` batch, excluding the count-only rows."""
    return batch.filter(col("ts").isNotNull()).select(POINTS_SCHEMA.names)


def get_distinct_series_ids(intakes: Sequence[IngestSource]) -> DataFrame:
    """Return the distinct ``series_id`` values across the sources' work lists."""
    return union_all(
        source.work_list.select("series_id") for source in intakes
    ).distinct()


def compute_batch_counts(
    batch: DataFrame, intakes: Sequence[IngestSource], *extra_aggs: Column
) -> DataFrame:
    """Compute a batch's ``COUNT_COLUMNS``, and any ``extra_aggs``, for every listed series."""
    source_rows = col("source_rows")
    rows_dropped = col("rows_dropped")
    counts = batch.groupBy("series_id").agg(
        F.sum(source_rows).alias("source_rows"),
        F.sum(rows_dropped).alias("rows_dropped"),
        F.sum(when(col("ts").isNull(), source_rows - rows_dropped)).alias(
            "rows_before_mark"
        ),
        F.sum(when(col("ts").isNotNull(), source_rows)).alias("rows_loaded"),
        count("ts").alias("points_written"),
        *extra_aggs,
    )
    return (
        get_distinct_series_ids(intakes)
        .join(counts, "series_id", "left")
        .fillna(0, COUNT_COLUMNS)
    )


def _build_load_result(
    merge_result: MergeResult, intakes: Sequence[IngestSource], store: PointStore
) -> LoadResult:
    failed_series = merge_result.failed.withColumn("failed", lit(True))
    counts = compute_batch_counts(merge_result.batch, intakes).join(
        store.ends(), "series_id", "left"
    )
    series = counts.join(failed_series, "series_id", "left").fillna(False, ["failed"])
    return LoadResult(
        series.select("series_id", *COUNT_COLUMNS, "end_ts", "failed"),
        merge_result.changes,
    )
