"""Store intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from stillwell.storage.files import ManagedFolder

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_scoped_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stillwell-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application, or the enclosing :func:`scope`, exits."""
    folder = _scoped_folder.get() or _application_folder(spark)
    return f"{folder.location}/{prefix}-{uuid.uuid4().hex}"


def new_application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is kept until the application exits, even when called inside a :func:`scope`."""
    return f"{_application_folder(spark).location}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` to scratch space and read it back. ``options`` are passed to the Parquet writer.

    This truncates the lineage like ``checkpoint()``. Using Parquet also gives the planner accurate size statistics
    and enables column pruning downstream.
    """
    spark = df.sparkSession
    location = new_scratch_path(spark, "rows")
    df.write.options(**options or {}).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Return the result of :func:`materialize` and a dict of small aggregates, which scan only the columns they use.

    An ``Observation`` would avoid the extra scan, but leaves the session unable to apply some MLlib models.
    """
    materialized_df = materialize(df)
    return (
        materialized_df,
        materialized_df.agg(*[metric.alias(name) for name, metric in metrics.items()])
        .first()
        .asDict(),
    )


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Give a block its own scratch directory, deleted on exit so that long-running streams don't accumulate files."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _application_folder(spark: SparkSession) -> ManagedFolder:
    parent = get_checkpoint_dir(spark)
    cache_key = spark.sparkContext.applicationId, parent
    if cache_key not in _application_folders:
        folder = ManagedFolder(spark, parent)
        folder.remove_at_exit()
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]
