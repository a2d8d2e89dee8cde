"""Apply Python functions to Arrow batches of text with bounded memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillwell.storage.files import SharedPath
from stillwell.storage.scratch import new_application_scratch_path

SLICE_BYTES = 1 << 20

_shipped_app_ids: set[str] = set()


def map_arrow_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to each Arrow batch slice. It must return the columns of ``schema``.

    Each slice is at most ``slice_bytes`` in size, unless it consists of a single row.
    """
    return map_tasks(rows, lambda slices: map(work, slices), schema, slice_bytes)


def map_tasks(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`map_arrow_slices`, but ``work`` iterates over all slices of a task and can keep state across them."""
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(
            batch_slice
            for batch in batches
            for batch_slice in _split_batch(batch, slice_bytes)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, so their allocators would otherwise hold this task's peak memory in later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(run_task, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{new_application_scratch_path(spark, package_dir.name)}.zip"
        SharedPath(spark, zip_path).write_bytes(buffer.getvalue())
        context.addPyFile(zip_path)
    _shipped_app_ids.add(context.applicationId)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2), max_bytes)
        yield from _split_batch(batch.slice(batch.num_rows // 2), max_bytes)
    elif batch.num_rows:
        yield batch
