"""The source tables that the jobs read, always with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.schemas import (
    FEED_SERIES_SCHEMA,
    SOURCE_SCHEMAS,
    conform_to_schema,
    empty_dataframe,
)
from stillwell.sources.ledger import ExportLedger
from stillwell.sources.recent_files import read_recent
from stillwell.sources.resume import READING_TABLES, IncrementalRequest
from stillwell.storage.csv import read_csv


def table_location(folder: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory within an export folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class Sources:
    """Provides the tables in ``SOURCE_SCHEMAS`` by name, as in ``sources["odm1_values"]``.

    Tables are opened lazily, so a job requires only the tables that it reads.

    Args:
        open_latest_timestamps: Returns the latest ``value_date_time`` per ``result_id``, for sources that can compute
            it without transferring their readings.
        open_resumed: Serves an :class:`IncrementalRequest` on a readings table, for sources that can skip readings
            that are not eligible for loading.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        open_latest_timestamps: Callable[[], DataFrame] | None = None,
        open_resumed: Callable[[str, IncrementalRequest], DataFrame] | None = None,
    ):
        self.spark = spark
        self._open_table = open_table
        self._open_newest_times = open_latest_timestamps
        self._open_resumed = open_resumed
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, ledger_location: str | None = None
    ) -> Sources:
        """Create sources backed by Parquet exports named ``<table>.parquet``.

        Args:
            ledger_location: Location of the :class:`ExportLedger` shared by the syncs of one store. If omitted, a
                request with ``count_history`` falls back to a full scan.
        """

        def open_table(name: str) -> DataFrame:
            return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
                table_location(folder, name)
            )

        def open_incremental(name: str, request: IncrementalRequest) -> DataFrame:
            export_location = table_location(folder, name)
            if not request.count_history:
                return read_recent(
                    open_table(name),
                    export_location,
                    READING_TABLES[name],
                    request.marks,
                )
            return (
                ExportLedger(spark, ledger_location, name, export_location).advance(
                    request.marks
                )
                if ledger_location
                else open_table(name)
            )

        return cls(spark, open_table, open_resumed=open_incremental)

    @classmethod
    def empty(cls, spark: SparkSession) -> Sources:
        """Create sources whose tables are all empty, as a base for :meth:`with_tables`."""
        return cls(spark, lambda name: empty_dataframe(spark, SOURCE_SCHEMAS[name]))

    def with_tables(self, **tables: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden. Columns are matched by name."""
        overrides = {
            name: conform_to_schema(df, SOURCE_SCHEMAS[name])
            for name, df in tables.items()
        }
        open_latest_timestamps = (
            None if "odm2_values" in overrides else self._open_newest_times
        )
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
            open_latest_timestamps,
            lambda name, request: (
                overrides[name] if name in overrides else self.readings(name, request)
            ),
        )

    def readings(
        self, name: str, request: IncrementalRequest | None = None
    ) -> DataFrame:
        """Read one of the ``READING_TABLES``, either in full or at least the rows that ``request`` requires."""
        return (
            self._open_resumed(name, request)
            if request and self._open_resumed
            else self[name]
        )

    def newest_times(self) -> DataFrame:
        """Return the latest reading time per ODM2 ``result_id`` as ``date_last_updated``, regardless of the value."""
        readings = (
            self._open_newest_times()
            if self._open_newest_times
            else self["odm2_values"]
        )
        return readings.groupBy("result_id").agg(
            F.max("value_date_time").alias("date_last_updated")
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open_table(name)
        return self._tables[name]


def read_feed_list(spark: SparkSession, location: str) -> DataFrame:
    """Read the manually maintained list of gauge series.

    The file extension determines the format: ``.csv`` with a header row, ``.json`` with one array of objects,
    ``.jsonl`` with one object per line, and otherwise Parquet. A malformed record fails the read instead of being
    parsed as nulls.
    """
    if location.endswith(".csv"):
        return read_csv(spark, location, FEED_SERIES_SCHEMA)
    reader = spark.read.schema(FEED_SERIES_SCHEMA)
    if location.endswith((".json", ".jsonl")):
        return reader.json(
            location, multiLine=location.endswith(".json"), mode="FAILFAST"
        )
    return reader.parquet(location)
