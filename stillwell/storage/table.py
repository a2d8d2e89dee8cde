"""A Parquet table that supports append, overwrite and upsert with snapshot isolation for readers."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, lit, struct, when
from pyspark.sql.types import StructType

from stillwell.functions.times import month_number
from stillwell.operators.joins import (
    null_safe_join_condition,
    estimated_bytes,
    union_all,
)
from stillwell.operators.pruning import build_key_filter
from stillwell.schemas import (
    LONG,
    TEXT,
    conform_to_schema,
    empty_dataframe,
    build_schema,
)
from stillwell.storage.files import SharedPath
from stillwell.storage.scratch import materialize_with_metrics
from stillwell.storage.versions import Version, VersionLog, ancestor_folders

MAX_ROWS_PER_FILE = 20_000_000

# Scanning a single file up to this size is faster than collecting the keys to filter it by.
SMALL_FILE_BYTES = 32 << 20

# Expected distinct keys per row group. Parquet writes the Bloom filter only if the keys overflow the dictionary.
BLOOM_FILTER_KEYS = 200_000

_MONTH_PARTITION_PATTERN = re.compile(r"write=[^/]+/month=(-?\d+)")


@dataclass(frozen=True)
class UpsertResult:
    """The result of an upsert.

    Attributes:
        changes: One row per compared row that was inserted or updated, with its key, the ``old`` and ``new``
            structs, and ``change`` (``insert`` or ``update``).
        written: The rows read back from the new files.
        retired: The rows of the replaced files.
    """

    changes: DataFrame
    written: DataFrame
    retired: DataFrame


class Table:
    """A copy-on-write Parquet table committed through :class:`VersionLog`. Only affected files are rewritten.

    Args:
        month_of: Non-null timestamp column used to partition the table by month.
        cluster_by: Columns to range-partition and sort files by. This enables data skipping for reads and writes
            and spreads a skewed key across multiple files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        month_of: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.versions = VersionLog(spark, location)
        self._month_of = month_of
        self._cluster_by = cluster_by
        self._leading_key = next(
            (name for name in cluster_by[:1] if schema[name].dataType in (TEXT, LONG)),
            None,
        )

    def has_reached(self, position: int) -> bool:
        """Return whether a write at or after this stream position has been committed."""
        committed_position = self.versions.current().position
        return committed_position is not None and committed_position >= position

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Return the current snapshot. If ``months`` (yyyyMM) is given, other months may be pruned."""
        return self._scan(_prune_by_month(self.versions.current().paths, months)).drop(
            "file"
        )

    def read_added_since(self, start_version: Version) -> DataFrame:
        """Return the rows appended since ``start_version``."""
        return self._scan(
            set(self.versions.current().paths) - set(start_version.paths)
        ).drop("file")

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the current rows that match ``df`` on month and clustering columns."""
        return self._scan(*self._narrow(self.versions.current().paths, df)).drop("file")

    def adopt(self, parquet_path: str) -> None:
        """Initialize a new table from Parquet files that have all its columns, without copying or modifying them."""
        self.versions.publish(
            Version(), [SharedPath(self.spark, parquet_path).absolute()]
        )

    def ranged(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Range-partition ``df`` to match the file layout: by an added ``month`` column and the clustering columns.

        The result can be grouped by all these columns and appended without another shuffle.
        """
        df, partition_cols = self._with_partitions(df)
        range_cols = [*partition_cols, *self._cluster_by]
        return (
            df.repartitionByRange(num_partitions, *range_cols)
            if num_partitions
            else df.repartitionByRange(*range_cols)
        )

    def append(
        self, df: DataFrame, position: int | None = None, is_ranged: bool = False
    ) -> None:
        """Append ``df``, matching columns by name. Set ``is_ranged`` if :meth:`ranged` already partitioned it."""
        version = self.versions.current()
        self._publish(version, version.paths, df, position, is_ranged)

    def replace(self, df: DataFrame, position: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._publish(self.versions.current(), [], df, position)

    def upsert(
        self,
        source_df: DataFrame,
        key_cols: Sequence[str],
        combine: Callable[[Column, Column], Column] | None = None,
        known_new: DataFrame | None = None,
        position: int | None = None,
    ) -> UpsertResult:
        """Insert ``source_df``, replacing existing rows that match on ``key_cols``. Key comparison is null-safe.

        Args:
            source_df: One row per key. It is read more than once, so it should be materialized.
            key_cols: Must include the ``month_of`` column. Any clustering columns among them enable data skipping.
            combine: Takes the existing and incoming non-key columns as structs and returns the struct to store.
            known_new: Additional rows whose keys are known not to be in the table. Inserted without a lookup.
        """
        version = self.versions.current()
        candidate_paths, predicate = self._narrow(
            version.paths, source_df.select(*key_cols)
        )
        changes_df = self._compare(
            self._scan(candidate_paths, predicate),
            conform_to_schema(source_df, self.schema),
            key_cols,
            combine,
        )
        affected_files, output_dfs = set(), [source_df]
        if candidate_paths:
            is_update = col("change") == "update"
            changes_df, metrics = materialize_with_metrics(
                changes_df, files=collect_set(when(is_update, col("file")))
            )
            affected_files = set(map(self.versions.path_of, metrics["files"]))
            unchanged_df = (
                self._scan(affected_files)
                .alias("a")
                .join(
                    changes_df.filter(is_update).alias("b"),
                    null_safe_join_condition(key_cols),
                    "left_anti",
                )
            )
            output_dfs = [unchanged_df, changes_df.select(*key_cols, "new.*")]
        if known_new is not None:
            output_dfs.append(known_new)
        merged_df = union_all(df.select(self.schema.names) for df in output_dfs)
        written_paths = self._publish(
            version, self._without(version.paths, affected_files), merged_df, position
        )
        return UpsertResult(
            changes_df.drop("file"),
            self._scan(written_paths).drop("file"),
            self._scan(affected_files).drop("file"),
        )

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        position: int | None = None,
    ) -> None:
        """Rewrite only the files that contain a key in ``keys_df``, applying ``transform`` to all of their rows."""
        version = self.versions.current()
        file_keys_df = (
            self._scan(*self._narrow(version.paths, keys_df))
            .select(*keys_df.columns, "file")
            .distinct()
        )
        affected_files = self._files_of(
            file_keys_df.join(keys_df, keys_df.columns, "left_semi")
        )
        if affected_files or position is not None:
            transformed_df = transform(self._scan(affected_files).drop("file"))
            self._publish(
                version,
                self._without(version.paths, affected_files),
                transformed_df,
                position,
            )

    def compact(self, months: Collection[int] | None = None) -> None:
        """Compact the output of many small writes into one directory per month without changing any rows."""
        version = self.versions.current()
        paths_to_compact = set(_prune_by_month(version.paths, months))
        self._publish(
            version,
            [path for path in version.paths if path not in paths_to_compact],
            self._scan(paths_to_compact),
        )

    def _compare(
        self,
        target_df: DataFrame,
        source_df: DataFrame,
        key_cols: Sequence[str],
        combine: Callable[[Column, Column], Column] | None,
    ) -> DataFrame:
        value_struct = struct(
            *[name for name in self.schema.names if name not in key_cols]
        )
        # Unlike the outer join below, the semi join can broadcast a small batch instead of shuffling the table.
        matched_df = target_df.alias("a").join(
            source_df.alias("b"), null_safe_join_condition(key_cols), "left_semi"
        )
        matched_df = matched_df.select(*key_cols, value_struct.alias("old"), "file")
        joined_df = (
            source_df.select(*key_cols, value_struct.alias("new"))
            .alias("a")
            .join(matched_df.alias("b"), null_safe_join_condition(key_cols), "left")
        )

        old, new = col("old"), col("new")
        if combine:
            joined_df = joined_df.withColumn(
                "new", when(old.isNull(), new).otherwise(combine(old, new))
            )
        change_type = when(old.isNull(), "insert").otherwise("update").alias("change")
        return joined_df.filter(~old.eqNullSafe(new)).select(
            *[f"a.{name}" for name in key_cols], old, new, change_type, "file"
        )

    def _narrow(
        self, paths: list[str], df: DataFrame
    ) -> tuple[list[str], Column | None]:
        """Return the paths that may match ``df`` and a predicate on its leading key and other clustering columns.

        Unlike a join, literals are pushed down to the scan, which skips data using Parquet statistics and Bloom filters.
        """
        if not paths or estimated_bytes(df) == 0:
            return [], None
        cluster_cols = [name for name in self._cluster_by if name in df.columns]
        has_month_col = self._month_of in df.columns
        months = (
            collect_set(month_number(col(self._month_of)))
            if has_month_col
            else lit(None)
        )
        bounds = [
            array(F.min(name), F.max(name)).cast("array<string>")
            for name in cluster_cols
        ]
        row_count, months, *bounds = df.agg(count("*"), months, *bounds).first()
        predicate = lit(True)
        for name, col_bounds in zip(cluster_cols, bounds, strict=True):
            low, high = (
                lit(bound).cast(self.schema[name].dataType) for bound in col_bounds
            )
            predicate &= col(name).isNull() | col(name).between(low, high)
        candidate_paths = _prune_by_month(paths, months) if row_count else []
        if (
            self._leading_key in cluster_cols
            and len(set(bounds[0])) > 1
            and self._has_parts_to_skip(candidate_paths)
        ):
            predicate &= (
                col(self._leading_key).isNull()
                | build_key_filter(df, self._leading_key).condition
            )
        return candidate_paths, predicate

    def _has_parts_to_skip(self, paths: list[str]) -> bool:
        sample_df = self._scan(paths[:2])
        return (
            len(sample_df.inputFiles()) > 1
            or estimated_bytes(sample_df) > SMALL_FILE_BYTES
        )

    def _scan(
        self, paths: Collection[str], predicate: Column | None = None
    ) -> DataFrame:
        """Read ``paths``, adding a ``file`` column with each row's source file."""
        if not paths:
            return empty_dataframe(self.spark, build_schema(self.schema, file=TEXT))
        locations = map(self.versions.locate, sorted(paths))
        df = self.spark.read.schema(self.schema).parquet(
            *locations, recursiveFileLookup=True
        )
        df = df.withColumn("file", col("_metadata.file_path"))
        return df if predicate is None else df.filter(predicate)

    def _files_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct source files of ``df``. The result is bounded by Spark's file listing for the scan."""
        return {
            self.versions.path_of(row.file)
            for row in df.select("file").distinct().collect()
        }

    def _without(self, paths: list[str], files: set[str]) -> list[str]:
        """Return ``paths`` excluding ``files``, expanding each affected directory into its remaining files."""
        affected_dirs, expanded_paths = ancestor_folders(files), []
        for path in paths:
            expanded_paths += (
                map(self.versions.path_of, self._scan([path]).inputFiles())
                if path in affected_dirs
                else [path]
            )
        if unknown_files := files - set(expanded_paths):
            raise RuntimeError(
                f"Files that were read are not in the table's list: {sorted(unknown_files)[:3]}"
            )
        return [path for path in expanded_paths if path not in files]

    def _publish(
        self,
        version: Version,
        retained_paths: list[str],
        df: DataFrame,
        position: int | None = None,
        is_ranged: bool = False,
    ) -> list[str]:
        df = conform_to_schema(df, self.schema)
        if self._cluster_by and not is_ranged:
            df = self.ranged(df).select(self.schema.names)
        written_paths = self._write(df, version.new_folder())
        self.versions.publish(version, retained_paths + written_paths, position)
        return written_paths

    def _with_partitions(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        if not self._month_of:
            return df, []
        return df.withColumn("month", month_number(col(self._month_of))), ["month"]

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        df, partition_cols = self._with_partitions(df)
        if self._cluster_by:
            df = df.sortWithinPartitions(*partition_cols, *self._cluster_by)
        location = self.versions.locate(folder)
        options = {"maxRecordsPerFile": MAX_ROWS_PER_FILE}
        if self._leading_key:
            options[f"parquet.bloom.filter.enabled#{self._leading_key}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{self._leading_key}"] = (
                BLOOM_FILTER_KEYS
            )
        df.write.options(**options).partitionBy(*partition_cols).parquet(location)
        if not partition_cols:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in SharedPath(self.spark, location).names()
            if name.startswith("month=")
        ]


def _prune_by_month(paths: list[str], months: Collection[int] | None) -> list[str]:
    """Return the paths that may contain rows for ``months``, or all paths if ``months`` is None."""
    if months is None:
        return paths
    return [
        path
        for path in paths
        if not (month_match := _MONTH_PARTITION_PATTERN.match(path))
        or int(month_match[1]) in months
    ]
