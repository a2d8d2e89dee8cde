"""Track processed Parquet exports so that a sync can count all readings while opening only new files.

Unlike a database, a directory cannot aggregate its own history, so each sync's result is persisted: readings eligible
for loading are kept as is, and the rest are rolled up into a few rows per series. The next sync adds the new files to
that state and rolls it up to the new watermarks.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64

from stillwell.functions.numbers import is_number, parse_number
from stillwell.operators.joins import join_lookup, union_all
from stillwell.operators.pruning import build_key_filter
from stillwell.schemas import LONG, SOURCE_SCHEMAS, TEXT, empty_dataframe, build_schema
from stillwell.sources.recent_files import partition_aware_reader
from stillwell.sources.resume import READING_TABLES
from stillwell.storage.files import uri_to_location
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table


class ExportLedger:
    """Incremental read state for one of the ``READING_TABLES``, whose Parquet files are at ``exports``.

    The ledger table holds at most eight rollup rows per series, the readings that were eligible at the last sync, and
    one ``file_stamp`` row per processed file. These are committed atomically, and a reading is rolled up only after the
    store's own watermark has passed it. A sync can therefore fail at any point without losing or double-counting data.
    """

    def __init__(self, spark: SparkSession, location: str, name: str, exports: str):
        self._spark, self._exports = spark, exports
        self._schema = SOURCE_SCHEMAS[name]
        self._columns = READING_TABLES[name]
        self.table = Table(
            spark,
            f"{location}/{name}",
            build_schema(self._schema, copies=LONG, file_stamp=LONG),
        )

    def advance(self, watermarks: DataFrame) -> DataFrame:
        """Ingest new files and serve an :class:`IncrementalRequest` for ``watermarks``, equivalent to a full scan.

        Processed files are rescanned, by key, only for series whose rolled-up readings have become eligible because the
        watermark moved back or the series was not requested before. If a processed file was modified or deleted, the
        ledger is rebuilt from all files.
        """
        watermarks = materialize(watermarks)
        files = self._files()
        ledger_readings = self._readings()
        processed = {
            row.file_stamp
            for row in self.table.read().select("file_stamp").dropna().collect()
        }
        if processed - files.keys():
            processed, ledger_readings = set(), ledger_readings.limit(0)
        if processed:
            ledger_readings = self._unfold(
                ledger_readings,
                watermarks,
                [files[fingerprint] for fingerprint in processed],
            )
        new_readings = self._read(
            file for fingerprint, file in files.items() if fingerprint not in processed
        )
        fingerprints = self._spark.createDataFrame(
            pa.table({"file_stamp": pa.array(list(files), pa.int64())})
        )
        self.table.replace(
            union_all(
                [
                    self._fold(union_all([ledger_readings, new_readings]), watermarks),
                    fingerprints,
                ]
            )
        )
        return self._readings()

    def _readings(self) -> DataFrame:
        return self.table.read().filter(col("file_stamp").isNull()).drop("file_stamp")

    def _files(self) -> dict[int, str]:
        """List the export files without opening them, keyed by a hash of path, size and modification time."""
        file_metadata = (
            self._spark.read.format("binaryFile")
            .load(self._exports)
            .select("_metadata")
            .select("_metadata.*")
        )
        fingerprint = xxhash64("file_path", "file_size", "file_modification_time")
        return {
            fingerprint: uri_to_location(uri)
            for fingerprint, uri in file_metadata.select(
                fingerprint, "file_path"
            ).collect()
        }

    def _read(self, files: Iterable[str]) -> DataFrame:
        if not (files := sorted(files)):
            return empty_dataframe(self._spark, self._schema)
        return partition_aware_reader(self._spark, self._exports, self._schema).parquet(
            *files
        )

    def _unfold(
        self,
        ledger_readings: DataFrame,
        watermarks: DataFrame,
        processed_files: Iterable[str],
    ) -> DataFrame:
        """Replace a series' ledger rows with its raw rows from processed files if a rolled-up reading is eligible."""
        key = list(self._columns.key)
        rollups = ledger_readings.filter(col("copies").isNotNull())
        series_to_reload = materialize(
            rollups.join(watermarks, key)
            .filter(self._reaches_mark())
            .select(key)
            .distinct()
        )
        if series_to_reload.isEmpty():
            return ledger_readings
        candidates = self._read(processed_files).filter(
            reduce(
                and_,
                [build_key_filter(series_to_reload, name).condition for name in key],
            )
        )
        return union_all(
            [
                join_lookup(ledger_readings, series_to_reload, key, "left_anti"),
                join_lookup(candidates, series_to_reload, key, "left_semi"),
            ]
        )

    def _fold(self, readings: DataFrame, watermarks: DataFrame) -> DataFrame:
        """Pass eligible rows through unshuffled. Roll up the rest to a count and max time per series and validity."""
        columns = self._columns
        key = list(self._columns.key)
        with_watermarks = join_lookup(
            readings,
            watermarks.select(*key, "mark", lit(True).alias("is_listed")),
            key,
            "left",
        )
        is_eligible = col("is_listed").isNotNull() & self._reaches_mark()
        validity_columns = (
            isnull(columns.time).alias("is_untimed"),
            self._blanked(columns.value),
            self._blanked(columns.offset),
        )
        reading_count = F.sum(coalesce("copies", lit(1))).alias("copies")
        rollups = (
            with_watermarks.filter(~is_eligible)
            .groupBy(*key, *validity_columns)
            .agg(F.max(columns.time).alias(columns.time), reading_count)
        )
        return union_all(
            [
                with_watermarks.filter(is_eligible).select(readings.columns),
                rollups.drop("is_untimed"),
            ]
        )

    def _reaches_mark(self) -> Column:
        event_time = col(self._columns.time)
        return event_time.isNotNull() & (
            col("mark").isNull() | (event_time >= col("mark"))
        )

    def _blanked(self, name: str) -> Column:
        """Map valid numbers in the column to zero and everything else to null."""
        data_type = self._schema[name].dataType
        numeric_value = (
            parse_number(col(name)) if data_type == TEXT else col(name).cast("double")
        )
        return when(is_number(numeric_value), lit(0).cast(data_type)).alias(name)
