"""Streaming ingestion of periodic logger exports.

A reading is late if it is older than the watermark (``mark``) that its series had when its export began to arrive.
Before any other write, each micro-batch records its new readings and their watermarks in a write-ahead journal. As a
result, an export can span several files and triggers, a batch replayed after a failure is classified the same way as
before, and redelivered readings are deduplicated by ``value_id``. New readings from an export that a later one has
already superseded are compared with the watermarks at the time they arrive.

The journal stays about the size of one export. Once a later export begins, the earlier export's readings are evicted
and only a bitmap of their IDs is kept.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    max_by,
    struct,
)

from stillwell.functions.times import floor_to_second
from stillwell.operators.joins import join_lookup
from stillwell.points.reads import latest_timestamps
from stillwell.points.store import POINT_KEY, PointStore
from stillwell.schemas import DOUBLE, INT, LONG, TEXT, TIME, build_schema
from stillwell.storage.scratch import materialize, materialize_with_metrics
from stillwell.storage.table import Table
from stillwell.streaming.delivered import DeliveredIds
from stillwell.streaming.job import StreamJob
from stillwell.sync.cleaning import coerce_odm2, is_clean
from stillwell.sync.intake import compute_watermarks

log = logging.getLogger(__name__)

LATE_READINGS_SCHEMA = build_schema(
    value_id=LONG,
    series_id=TEXT,
    export_no=INT,
    ts=TIME,
    value=DOUBLE,
    utc_offset=DOUBLE,
    mark=TIME,
)
_JOURNAL_SCHEMA = build_schema(LATE_READINGS_SCHEMA, batch_id=LONG)


class ExportJob(StreamJob):
    """Base class for jobs that process clean readings for a static work list of ``result_id`` and ``series_id``."""

    def __init__(self, spark: SparkSession, location: str, work_list_df: DataFrame):
        super().__init__(spark, location)
        self._work_list = materialize(work_list_df)
        self.journal = Table(spark, f"{location}/journal", _JOURNAL_SCHEMA)
        self.delivered = DeliveredIds(spark, f"{location}/delivered")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        clean_df = coerce_odm2(stream_df).filter(is_clean())
        return clean_df.select(
            "value_id", "result_id", "export_no", "ts", "value", "utc_offset"
        )

    def _record(
        self, batch_df: DataFrame, batch_id: int, series_ends_df: DataFrame
    ) -> DataFrame:
        """Journal the batch's new readings with their watermarks, unless an earlier attempt did, and read them back."""
        if not self.journal.has_reached(batch_id):
            matched_df = join_lookup(
                batch_df.dropDuplicates(["value_id"]), self._work_list, ["result_id"]
            )
            readings_df, batch_metrics = materialize_with_metrics(
                matched_df, exports=collect_set("export_no")
            )
            recent_df = self.journal.read().filter(
                col("export_no") >= lit(min(batch_metrics["exports"], default=None))
            )
            new_df = self.delivered.unseen(readings_df).join(
                recent_df, ["export_no", "value_id"], "left_anti"
            )
            new_df, new_metrics = materialize_with_metrics(
                new_df, exports=collect_set("export_no")
            )
            if replayed_exports := sorted(
                set(batch_metrics["exports"]) - set(new_metrics["exports"])
            ):
                log.warning(
                    "Passing over exports %s: %s already has these readings.",
                    replayed_exports,
                    self.location,
                )

            in_progress_df = recent_df.filter(
                col("export_no") == lit(recent_df.agg(F.max("export_no")).first()[0])
            )
            watermarked_df = with_export_watermarks(
                new_df, series_ends_df, in_progress_df
            )
            self.journal.append(
                watermarked_df.withColumn("batch_id", lit(batch_id)), position=batch_id
            )
        return self.journal.read().filter(col("batch_id") == batch_id)

    def _retire_finished_exports(self, series_ends_df: DataFrame) -> None:
        """Evict finished exports from the journal after a batch. If this is interrupted, the next batch catches up.

        Readings in the last second of their series are retained, because a late arrival from the same export could
        still conflict with them.
        """
        journal_df = self.journal.read()
        oldest_export, latest_export = journal_df.agg(
            F.min("export_no"), F.max("export_no")
        ).first()
        if oldest_export == latest_export:
            return
        finished_df = journal_df.filter(col("export_no") < latest_export)
        watermarks_df = compute_watermarks(series_ends_df).toDF(
            "series_id", "next_mark"
        )
        should_retain = (col("export_no") == latest_export) | (
            col("ts") >= col("next_mark")
        )
        self.delivered.add(finished_df)
        self.journal.rewrite(
            finished_df.select("export_no").distinct(),
            lambda df: join_lookup(df, watermarks_df, ["series_id"], "left").filter(
                should_retain
            ),
        )


class ExportSync(ExportJob):
    """Incrementally loads exports into the store at ``location``, resuming each series from its own watermark."""

    def __init__(self, spark: SparkSession, location: str, work_list_df: DataFrame):
        super().__init__(spark, location, work_list_df)
        self.store = PointStore(spark, location)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.points.has_reached(batch_id):
            return
        on_time_df = self._record(batch_df, batch_id, self.store.ends()).filter(
            ~_is_late()
        )
        export_numbers = sorted(
            row.export_no for row in on_time_df.select("export_no").distinct().collect()
        )
        for export_no in export_numbers:
            # An earlier trigger may have delivered a reading from this export with the same series and timestamp.
            in_export = col("export_no") == export_no
            candidates_df = self.journal.read().filter(in_export & ~_is_late())
            candidates_df = candidates_df.join(
                on_time_df.filter(in_export), list(POINT_KEY), "left_semi"
            )
            self.store.upsert(
                _deduplicate_readings(candidates_df),
                position=batch_id if export_no == export_numbers[-1] else None,
            )
        self._retire_finished_exports(self.store.ends())

    def read(self) -> DataFrame:
        return self.store.read()


class LateReadings(ExportJob):
    """Writes the late readings that :class:`ExportSync` skips to a table for a later :func:`backfill`.

    It consumes the same exports but tracks its own watermarks, so it can run alongside the sync without reading the store.
    """

    def __init__(self, spark: SparkSession, location: str, work_list_df: DataFrame):
        super().__init__(spark, location, work_list_df)
        self.backfill = backfill_table(spark, location)
        self.ends = Table(
            spark, f"{location}/ends", build_schema(series_id=TEXT, end_ts=TIME)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ends.has_reached(batch_id):
            return
        series_ends_df = self.ends.read()
        readings_df = self._record(batch_df, batch_id, series_ends_df)
        if not self.backfill.has_reached(batch_id):
            self.backfill.append(readings_df.filter(_is_late()), position=batch_id)
        timestamps_df = readings_df.select("series_id", "ts").union(
            series_ends_df.select("series_id", "end_ts")
        )
        self.ends.replace(latest_timestamps(timestamps_df), position=batch_id)
        self._retire_finished_exports(self.ends.read())

    def read(self) -> DataFrame:
        return self.backfill.read()


def backfill_table(spark: SparkSession, location: str) -> Table:
    """Return the late readings table of the :class:`LateReadings` at ``location``."""
    return Table(spark, f"{location}/backfill", LATE_READINGS_SCHEMA)


def backfill(store: PointStore, late_readings_table: Table) -> DataFrame:
    """Upsert all late readings into the store, regardless of age, and return the inserted or updated points."""
    return store.upsert(_deduplicate_readings(late_readings_table.read()))


def with_export_watermarks(
    readings_df: DataFrame, series_ends_df: DataFrame, in_progress_df: DataFrame
) -> DataFrame:
    """Add a ``mark`` column with the watermark of each reading's series as of the start of its export.

    A late reading is older than the watermark, so loading or skipping it does not affect the latest timestamp.
    The watermarks for a whole backlog of exports can therefore be computed at once.

    Args:
        in_progress_df: Watermarked readings received so far for the latest export. Their series keep the same
            watermarks for the rest of that export.
    """
    key_cols = ["series_id", "export_no"]
    prior_exports_window = (
        Window.partitionBy("series_id")
        .orderBy("export_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    existing_watermarks_df = in_progress_df.groupBy(key_cols).agg(
        struct(F.min("mark").alias("mark")).alias("begun")
    )
    computed_watermark = struct(
        floor_to_second(
            greatest(F.max("newest").over(prior_exports_window), "end_ts")
        ).alias("mark")
    )
    watermarks_df = (
        readings_df.groupBy(key_cols)
        .agg(F.max("ts").alias("newest"))
        .join(series_ends_df.select("series_id", "end_ts"), "series_id", "left")
        .join(existing_watermarks_df, key_cols, "left")
        .select(*key_cols, coalesce("begun", computed_watermark)["mark"].alias("mark"))
    )
    return join_lookup(readings_df, watermarks_df, key_cols)


def _is_late() -> Column:
    return (col("ts") < col("mark")).eqNullSafe(True)


def _deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Keep one reading per series and timestamp, preferring the latest export and then the highest ``value_id``."""
    latest_reading = max_by(
        struct("value", "utc_offset"), struct("export_no", "value_id")
    ).alias("last")
    return (
        readings_df.groupBy(*POINT_KEY).agg(latest_reading).select(*POINT_KEY, "last.*")
    )
