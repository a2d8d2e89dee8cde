"""Write operations for the point store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from stillwell.functions.text import first_matching_label
from stillwell.operators.joins import join_lookup, union_all
from stillwell.operators.sizing import estimate_task_count
from stillwell.points.reads import read_range
from stillwell.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    POINTS_SCHEMA,
    TEXT,
    TIME,
    conform_to_schema,
    empty_dataframe,
    build_schema,
)
from stillwell.sources.tables import table_location
from stillwell.storage.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from stillwell.storage.table import Table, UpsertResult

POINT_KEY = ("series_id", "ts")

# Including the offset in the key preserves both readings when a local hour repeats at the end of daylight saving time.
POINT_KEY_WITH_OFFSET = (*POINT_KEY, "utc_offset")

CHANGES_SCHEMA = build_schema(
    series_id=TEXT,
    ts=TIME,
    change=TEXT,
    value=DOUBLE,
    utc_offset=DOUBLE,
    old_value=DOUBLE,
    old_utc_offset=DOUBLE,
)

# ``failed`` is true if read-back verification of the last write did not find the expected points for the series.
_SERIES_STATS_SCHEMA = build_schema(
    series_id=TEXT,
    end_ts=TIME,
    end_value=DOUBLE,
    end_utc_offset=DOUBLE,
    points=LONG,
    failed=BOOLEAN,
)


def latest_points(points: DataFrame) -> DataFrame:
    """Return the latest point of each series, with the series' point count in ``points``."""
    return points.groupBy("series_id").agg(
        F.max("ts").alias("end_ts"),
        max_by("value", "ts").alias("end_value"),
        max_by("utc_offset", "ts").alias("end_utc_offset"),
        count("*").alias("points"),
    )


def group_by_point(df: DataFrame, estimated_rows: int) -> GroupedData:
    """Group by ``POINT_KEY`` and ``day``, scaling the partition count with ``estimated_rows`` to bound task size.

    Duplicate keys are rare, so map-side aggregation would only buffer an entire scan task's rows in memory.
    Partitioning by series and day compresses well and still spreads a skewed series across tasks.
    """
    with_day = df.withColumn("day", col("ts").cast("date"))
    return with_day.repartition(
        estimate_task_count(df.sparkSession, estimated_rows), "series_id", "day"
    ).groupBy(*POINT_KEY, "day")


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge.

    Attributes:
        batch: The materialized input rows.
        changes: The intended inserts and updates, in ``CHANGES_SCHEMA``.
        failed: Each ``series_id`` whose written files are missing a changed or previously stored point.
    """

    batch: DataFrame
    changes: DataFrame
    failed: DataFrame


class PointStore:
    """Points partitioned by month and sorted by series and time, plus a small per-series stats table.

    The stats table holds each series' latest point and point count, so a typical sync does not read the stored points.
    It records the points table version it describes, and is recomputed if an interrupted run or a delete left it stale.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.points = Table(
            spark,
            f"{location}/points",
            POINTS_SCHEMA,
            month_of="ts",
            cluster_by=POINT_KEY,
        )
        self._extents = Table(spark, f"{location}/extents", _SERIES_STATS_SCHEMA)

    def read(self) -> DataFrame:
        return self.points.read()

    def read_range(
        self,
        series: DataFrame | Sequence[str],
        after: datetime | None = None,
        before: datetime | None = None,
    ) -> DataFrame:
        """Read the given series within optional, exclusive bounds. Other month partitions are pruned before listing."""
        start = after or datetime.min
        end = before or datetime.max
        months = range(start.year * 100 + start.month, end.year * 100 + end.month + 1)
        return read_range(self.points.read(months), series, after, before)

    def ends(self) -> DataFrame:
        """Return the latest point of each series."""
        return self.extents().drop("points")

    def extents(self) -> DataFrame:
        """Return :func:`latest_points` for the current version, refreshing the stats table if it is stale."""
        version = self.points.versions.current()
        if not version.paths:
            return latest_points(self.read())
        if not self._extents.has_reached(version.number):
            self._extents.replace(latest_points(self.read()), position=version.number)
        return self._extents.read().filter(col("points") > 0).drop("failed")

    def upsert(
        self,
        points: DataFrame,
        key: Sequence[str] = POINT_KEY,
        position: int | None = None,
    ) -> DataFrame:
        """Run :meth:`merge` and return only the changes."""
        return self.merge(points, key, position).changes

    def merge(
        self,
        batch: DataFrame,
        key: Sequence[str] = POINT_KEY,
        position: int | None = None,
        known_new: DataFrame | None = None,
    ) -> MergeResult:
        """Upsert the points in ``batch``, replacing stored points with the same key.

        Each row is classified against the latest stored point of its series. Only rows that precede or conflict with
        that point need a lookup in the stored points. If there are none, no stored points are read.

        Args:
            batch: One row per key. Rows with a null ``ts`` and extra columns are not stored. Evaluated twice if the
                series stats are too large to broadcast.
            key: ``POINT_KEY`` or ``POINT_KEY_WITH_OFFSET``. Use the same key for all writes to a store.
            known_new: Additional points to append without a lookup, all newer than their series' latest point. They
                are read more than once, so they should be materialized.
        """
        base_version = self.points.versions.current()
        series_stats = self.extents()
        classified = join_lookup(
            batch, series_stats.drop("points"), ["series_id"], "left"
        ).select(*batch.columns, _verification_status())
        needs_lookup = col("standing") == "doubtful"
        is_append = col("standing") == "beyond_end"
        classified, metrics = materialize_with_metrics(
            classified, doubtful=count_if(needs_lookup), beyond=count_if(is_append)
        )
        empty_df = empty_dataframe(batch.sparkSession, POINTS_SCHEMA)
        to_upsert = classified.filter(needs_lookup) if metrics["doubtful"] else empty_df
        to_append = (
            classified.filter(is_append).select(POINTS_SCHEMA.names)
            if metrics["beyond"]
            else empty_df
        )
        if known_new is not None:
            to_append = to_append.unionByName(known_new)
        upsert_result = self.points.upsert(
            to_upsert, key, known_new=to_append, position=position
        )

        old_offset = col("utc_offset") if "utc_offset" in key else col("old.utc_offset")
        upsert_changes = upsert_result.changes.select(
            *key,
            "change",
            "new.*",
            col("old.value").alias("old_value"),
            when(col("change") == "update", old_offset).alias("old_utc_offset"),
        )
        changes = conform_to_schema(
            union_all([upsert_changes, to_append.withColumn("change", lit("insert"))]),
            CHANGES_SCHEMA,
        )
        self._extents.replace(
            _series_stats_after_merge(series_stats, changes, upsert_result),
            position=base_version.number + 1,
        )
        failed = self._extents.read().filter("failed").select("series_id")
        return MergeResult(classified.drop("standing"), changes, failed)

    def replace(self, points: DataFrame) -> None:
        """Atomically replace all points. Readers never see an intermediate empty store."""
        self.points.replace(points)

    def clear(self) -> None:
        """Drop all series."""
        self.replace(self.read().limit(0))

    def drop(self, series: DataFrame) -> None:
        """Delete all points of the series listed in the ``series_id`` column."""
        keys = materialize(series.select("series_id").distinct())
        self.points.rewrite(
            keys, lambda points: join_lookup(points, keys, ["series_id"], "left_anti")
        )

    def move(self, migrations: DataFrame) -> None:
        """Migrate the points of each ``old_id`` to its single ``new_id``.

        On a timestamp conflict, a point already stored under the new key wins. Otherwise the smallest old key wins.
        """
        id_mapping = materialize(
            migrations.select(col("old_id").alias("series_id"), "new_id")
        )
        stored_mapping = (
            self.read().select("series_id").distinct().join(id_mapping, "series_id")
        )
        affected_ids = materialize(
            stored_mapping.select(
                explode(array("series_id", "new_id")).alias("series_id")
            ).distinct()
        )

        def rekey_points(points: DataFrame) -> DataFrame:
            unaffected = join_lookup(points, affected_ids, ["series_id"], "left_anti")
            candidates = join_lookup(
                points,
                affected_ids.join(id_mapping, "series_id", "left"),
                ["series_id"],
            )
            rank = struct(col("new_id").isNotNull(), "series_id")
            deduplicated = candidates.groupBy(
                coalesce("new_id", "series_id").alias("series_id"), "ts"
            ).agg(min_by(struct("value", "utc_offset"), rank).alias("point"))
            return unaffected.unionByName(deduplicated.select(*POINT_KEY, "point.*"))

        self.points.rewrite(affected_ids, rekey_points)


def create_scratch_store(spark: SparkSession, folder: str) -> PointStore:
    """Create a scratch store seeded from the ``stored_points`` table in ``folder``, which is never modified."""
    store = PointStore(spark, new_scratch_path(spark, "store"))
    store.points.adopt(table_location(folder, "stored_points"))
    return store


def _verification_status() -> Column:
    matches_latest = (
        (col("ts") == col("end_ts"))
        & col("value").eqNullSafe(col("end_value"))
        & col("utc_offset").eqNullSafe(col("end_utc_offset"))
    )
    status_conditions = {
        "no_point": col("ts").isNull(),
        "beyond_end": col("end_ts").isNull() | (col("ts") > col("end_ts")),
        "repeats_end": matches_latest,
    }
    return first_matching_label(status_conditions, "doubtful").alias("standing")


def _series_stats_after_merge(
    previous_stats: DataFrame, changes: DataFrame, upsert_result: UpsertResult
) -> DataFrame:
    """Update the series stats and verify the write, using a single aggregation over the files as read back.

    The written points must equal the retired points with ``changes`` applied. If so, every point occurs an even number
    of times across the inputs below and each series' XOR checksum is zero. This avoids joining or shuffling points.
    Rewritten files also contain old points, so a series' latest point is replaced only by one at least as recent.
    """

    def hash_points(
        points: DataFrame, *extra_columns: Column, prefix: str = ""
    ) -> DataFrame:
        point_hash = xxhash64("ts", f"{prefix}value", f"{prefix}utc_offset")
        return points.select("series_id", point_hash.alias("hash"), *extra_columns)

    end_columns = [
        col(name).alias(f"end_{name}") for name in ("ts", "value", "utc_offset")
    ]
    checksum_inputs = [
        hash_points(upsert_result.written, lit(1).alias("points"), *end_columns),
        hash_points(upsert_result.retired, lit(-1).alias("points")),
        hash_points(changes),
        hash_points(changes.filter(col("change") == "update"), prefix="old_"),
    ]
    latest_aggs = [
        max_by(name, "end_ts").alias(name)
        for name in ("end_ts", "end_value", "end_utc_offset")
    ]
    reconciliation_aggs = F.sum("points").alias("points"), (bit_xor("hash") != 0).alias(
        "failed"
    )
    write_stats = (
        union_all(checksum_inputs)
        .groupBy("series_id")
        .agg(*latest_aggs, *reconciliation_aggs)
        .withColumn("is_written", lit(True))
    )

    latest_point = F.max(
        struct("end_ts", "is_written", "end_value", "end_utc_offset")
    ).alias("last")
    total_aggs = F.sum("points").alias("points"), F.max("failed").alias("failed")
    merged_stats = (
        union_all([previous_stats, write_stats])
        .groupBy("series_id")
        .agg(latest_point, *total_aggs)
    )
    return merged_stats.select("series_id", "last.*", "points", "failed")
