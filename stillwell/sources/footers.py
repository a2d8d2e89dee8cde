"""Read Parquet footer statistics on the executors."""

import sys
from collections.abc import Iterator, Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Ship this module's code with the task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def max_timestamp_per_file(
    spark: SparkSession, files: Sequence[str], column: str
) -> dict[str, datetime | None]:
    """Return each file's max wall-clock timestamp in ``column``, or None if its footer is unreadable or lacks it."""

    def append_max_timestamps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_timestamps = [
                _read_max_timestamp(uri, column) for uri in batch["file"].to_pylist()
            ]
            yield batch.append_column(
                "newest", pa.array(max_timestamps, pa.timestamp("us"))
            )

    files_df = spark.createDataFrame(pa.table({"file": pa.array(files, pa.string())}))
    return dict(
        files_df.mapInArrow(
            append_max_timestamps, "file string, newest timestamp_ntz"
        ).collect()
    )


def _read_max_timestamp(uri: str, column: str) -> datetime | None:
    try:
        file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        footer = pq.read_metadata(path, filesystem=file_system)
        column_index = footer.schema.names.index(column)
        row_group_stats = [
            footer.row_group(i).column(column_index).statistics
            for i in range(footer.num_row_groups)
        ]
        max_timestamps = [
            stats.max if stats is not None and stats.has_min_max else None
            for stats in row_group_stats
        ]
    except (OSError, ValueError, OverflowError, pa.ArrowException):
        return None
    has_usable_stats = all(
        isinstance(ts, datetime) and ts.tzinfo is None for ts in max_timestamps
    )
    return max(max_timestamps, default=None) if has_usable_stats else None
