"""Shared streaming utilities: a Parquet file source and a base class for jobs that write micro-batches to tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stillwell.storage import scratch
from stillwell.storage.files import SharedPath


def read_stream(
    spark: SparkSession, location: str, schema: StructType, **options
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream.

    Args:
        options: Options for Spark's file source, such as ``maxBytesPerTrigger``.
    """
    if SharedPath(spark, location).is_file():
        # The file source requires a folder or a glob, so wrap the file name in a glob with a single alternative.
        folder, separator, file_name = location.rpartition("/")
        location = f"{folder}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(location)


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``location`` and resumes from there.

    Spark replays the last micro-batch after a restart, so :meth:`write` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at ``trigger_interval``, such as ``"5 minutes"``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_in_scope)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.location}/checkpoint"
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the current result."""
        self.start(stream).awaitTermination()
        return self.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def _write_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch.scope(self.spark):
            self.write(batch, batch_id)
