"""Recover series that are blocked by a future-dated point.

A logger with a wrong clock can store a point years ahead. That advances the watermark, so later syncs load nothing.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stillwell.functions.text import first_matching_label
from stillwell.functions.times import wall_clock
from stillwell.points.store import POINT_KEY, PointStore
from stillwell.schemas import POINTS_SCHEMA
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table
from stillwell.sync.intake import IngestSource
from stillwell.sync.load import LoadResult, load_new


def quarantine_table(store: PointStore) -> Table:
    """Return the table that holds a store's future-dated points so a technician can correct their timestamps."""
    return Table(
        store.points.spark,
        f"{store.location}/quarantine",
        POINTS_SCHEMA,
        cluster_by=POINT_KEY,
    )


def quarantine_future_points(store: PointStore, future_after: datetime) -> None:
    """Quarantine points after a wall-clock cutoff. They are copied before deletion, so an interruption loses no data."""
    is_future = col("ts") > wall_clock(future_after)
    months = range(future_after.year * 100 + future_after.month, 2**31)
    future_points = materialize(store.points.read(months).filter(is_future))
    if not future_points.isEmpty():
        quarantine_table(store).upsert(future_points, POINT_KEY)
        store.points.rewrite(
            future_points.select(*POINT_KEY), lambda points: points.filter(~is_future)
        )


def recover_blocked_series(
    store: PointStore, ingest_sources: Sequence[IngestSource], future_after: datetime
) -> LoadResult:
    """Quarantine future-dated points, then load their series' missed readings from the recomputed watermarks.

    The series are taken from the whole quarantine table, so if a run stops after moving the points, the next run
    completes the recovery. Pass ``future_after`` to later syncs too, so the series are not blocked again.
    """
    quarantine_future_points(store, future_after)
    blocked_series = materialize(
        quarantine_table(store).read().select("series_id").distinct()
    )
    return load_new(
        store,
        [source.only(blocked_series) for source in ingest_sources],
        count_history=False,
        future_after=future_after,
    )


def point_states(store: PointStore, recovery_result: LoadResult) -> DataFrame:
    """Label every stored or quarantined point as ``quarantined``, ``recovered``, ``updated`` or ``kept``."""
    change = col("change")
    state = first_matching_label(
        {"recovered": change == "insert", "updated": change == "update"}, "kept"
    )
    stored = store.read().join(
        materialize(recovery_result.changes.select(*POINT_KEY, change)),
        list(POINT_KEY),
        "left",
    )
    quarantined = quarantine_table(store).read().withColumn("state", lit("quarantined"))
    return stored.select(*POINTS_SCHEMA.names, state.alias("state")).unionByName(
        quarantined
    )
