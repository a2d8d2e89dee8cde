"""Run reports. They can have a row per series, so they are written as tables instead of being printed."""

from __future__ import annotations

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stillwell.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


class Reports:
    """The reports for one run, each stored as a Parquet dataset in a new run directory under ``location``."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self._spark = spark
        base_path = (location or new_scratch_path(spark, "reports")).rstrip("/")
        self.folder = (
            f"{base_path}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report and return a DataFrame backed by the written files."""
        location = f"{self.folder}/{name}"
        df.write.parquet(location)
        log.info("Wrote report %s", location)
        return self._spark.read.schema(df.schema).parquet(location)

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self.folder}/{name}")
