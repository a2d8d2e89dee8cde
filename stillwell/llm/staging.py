"""Staging of intermediate tables for corpus jobs."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stillwell.llm.memory import release_memory_if_due
from stillwell.operators.joins import estimated_bytes, shuffle_partitions
from stillwell.storage.scratch import materialize, new_scratch_path
from stillwell.storage.table import Table

# Maximum number of narrow rows (about 64 MiB) in one task's hash table, which cannot spill to disk.
HASHED_ROWS_PER_TASK = 500_000

# Parquet size up to which a single task can sort or aggregate a narrow table faster than a shuffle can be scheduled.
SMALL_TABLE_BYTES = 4 << 20

# Applied while writing a table. Small Arrow batches limit buffer sizes in both the JVM and the Python workers.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str]] = {}


def stage(rows: DataFrame, options: Mapping[str, object] | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back, so that the result survives executor loss.

    Upstream shuffle files are cleaned up immediately instead of accumulating over a long job. A staged table also
    gets its own shuffle in a join, which lets adaptive query execution split a skewed key on the other side.
    """
    with _write_settings_applied(rows.sparkSession):
        return materialize(rows, options)


def stage_all(spark: SparkSession, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    """Write any number of DataFrames sequentially and read them back as one table with the given ``schema``."""
    table = Table(spark, new_scratch_path(spark, "parts"), StructType.fromDDL(schema))
    for df in dfs:
        with _write_settings_applied(spark):
            table.append(df)
    return table.read()


def hint_shuffle_hash_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` as the build side of a shuffle hash join if its ``max_rows`` narrow rows safely fit in task memory.

    This avoids sorting the texts on the other side. Otherwise, hint a sort-merge join, which can spill to disk.
    """
    fits_in_memory = max_rows <= HASHED_ROWS_PER_TASK * shuffle_partitions(
        df.sparkSession
    )
    return df.hint("shuffle_hash" if fits_in_memory else "merge")


def coalesce_if_small(staged_df: DataFrame) -> DataFrame:
    """Coalesce a staged table of up to ``SMALL_TABLE_BYTES`` to one partition. Larger tables are returned unchanged.

    Single-partition tables are aggregated and joined with each other in one task, without a shuffle or a broadcast.
    """
    return (
        staged_df.coalesce(1).hint("merge")
        if estimated_bytes(staged_df) <= SMALL_TABLE_BYTES
        else staged_df
    )


@contextmanager
def _write_settings_applied(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the write settings. They are session-wide, so the last thread to exit restores the originals."""
    with _lock:
        if spark not in _active_writers:
            _saved_settings[spark] = _swap_settings(spark, _WRITE_SETTINGS)
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                _swap_settings(spark, _saved_settings.pop(spark))
    release_memory_if_due(spark)


def _swap_settings(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_settings
