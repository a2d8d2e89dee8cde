"""A common ingestion interface for all source kinds, with watermark helpers for incremental loads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stillwell.functions.times import floor_to_second, wall_clock
from stillwell.operators.joins import join_lookup
from stillwell.sources.resume import IncrementalRequest
from stillwell.sync.cleaning import is_clean

READING_COLUMNS = ("ts", "value", "utc_offset", "reject_reason", "arrival")


def arrival(
    number: Column | None = None,
    name: Column | None = None,
    position: Column | None = None,
) -> Column:
    """Build the ordering key for deduplicating readings by series and timestamp. The greatest key takes precedence."""
    return struct(
        lit(number).cast("long").alias("number"),
        lit(name).cast("string").alias("name"),
        lit(position).cast("int").alias("position"),
    )


def compute_watermarks(
    series_ends: DataFrame, lookback: timedelta = timedelta(0)
) -> DataFrame:
    """Compute each stored series' watermark: its ``end_ts`` floored to the second, minus ``lookback``."""
    return series_ends.select(
        "series_id", (floor_to_second(col("end_ts")) - lit(lookback)).alias("mark")
    )


def with_watermarks(entries: DataFrame, watermarks: DataFrame | None) -> DataFrame:
    """Add each entry's watermark as ``mark``. It is null if the series is not stored or ``watermarks`` is None."""
    if watermarks is None:
        return entries.withColumn("mark", lit(None).cast("timestamp_ntz"))
    return entries.join(watermarks, "series_id", "left")


def is_at_or_after_watermark() -> Column:
    """True if a reading is at or after its series' watermark, or the series has no watermark."""
    return col("mark").isNull() | (col("ts") >= col("mark"))


def is_after_series_end(lookback: timedelta = timedelta(0)) -> Column:
    """True if the watermark, computed with ``lookback``, proves a reading is newer than its series' stored points."""
    return col("mark").isNull() | (
        col("ts") >= col("mark") + lit(lookback + timedelta(seconds=1))
    )


def is_eligible_for_load() -> Column:
    """True for a clean reading at or after its watermark."""
    return is_clean() & is_at_or_after_watermark()


def reject_future_readings(
    readings: DataFrame, future_after: datetime | None
) -> DataFrame:
    """Reject eligible readings after a wall-clock cutoff. Storing them would advance the watermark past real data."""
    if future_after is None:
        return readings
    is_future = is_eligible_for_load() & (col("ts") > wall_clock(future_after))
    return readings.withColumn(
        "reject_reason", when(is_future, "future").otherwise(col("reject_reason"))
    )


@dataclass(frozen=True)
class IngestSource:
    """A source's readings and the work list that maps them to series.

    Attributes:
        work_list: Distinct rows of the ``key`` columns and ``series_id``.
        scan: Returns the ``key`` columns and ``READING_COLUMNS`` of all readings, or of those selected by an
            :class:`IncrementalRequest`.
    """

    work_list: DataFrame
    scan: Callable[[IncrementalRequest | None], DataFrame]
    key: tuple[str, ...]

    @classmethod
    def of_rows(
        cls, work_list: DataFrame, rows: DataFrame, key: tuple[str, ...]
    ) -> IngestSource:
        """Wrap readings that are already available, where an incremental scan would save no work."""
        return cls(work_list, lambda request: rows, key)

    def only(self, series_ids: DataFrame) -> IngestSource:
        """Return this source restricted to the given ``series_id`` values."""
        return IngestSource(
            self.work_list.join(series_ids, "series_id", "left_semi"),
            self.scan,
            self.key,
        )

    def readings(
        self, watermarks: DataFrame | None = None, count_history: bool = True
    ) -> DataFrame:
        """Return the listed series' readings with ``series_id``, ``mark`` and ``copies`` (source rows per row).

        Args:
            watermarks: Pushed down to the source, which may then pre-aggregate or skip older readings.
            count_history: If False, return only the readings at or after each watermark.
        """
        entries = with_watermarks(self.work_list, watermarks)
        rows = self.scan(
            None
            if watermarks is None
            else IncrementalRequest(self._earliest_marks(entries), count_history)
        )
        source_row_count = (
            coalesce("copies", lit(1)) if "copies" in rows.columns else lit(1)
        )
        rows = rows.select(
            *self.key, *READING_COLUMNS, source_row_count.cast("long").alias("copies")
        )
        series_readings = join_lookup(rows, entries, self.key).select(
            "series_id", "mark", *READING_COLUMNS, "copies"
        )
        return (
            series_readings
            if count_history
            else series_readings.filter(is_at_or_after_watermark())
        )

    def _earliest_marks(self, entries: DataFrame) -> DataFrame:
        """Return the minimum watermark per source key, which can map to several series. In a struct, null sorts first."""
        min_watermark = F.min(struct("mark"))["mark"].alias("mark")
        return entries.dropna(subset=self.key).groupBy(*self.key).agg(min_watermark)
