"""Track the latest reading of every ODM1 series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from stillwell.schemas import (
    DOUBLE,
    ODM1_KEY_SCHEMA,
    ODM1_SERIES_KEY,
    TIME,
    build_schema,
)
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table
from stillwell.streaming.job import StreamJob
from stillwell.sync.cleaning import coerce_odm1, is_clean

LATEST_READINGS_SCHEMA = build_schema(
    ODM1_KEY_SCHEMA, end_ts=TIME, end_value=DOUBLE, end_utc_offset=DOUBLE
)


class LatestReadingsJob(StreamJob):
    """Maintains one state row per series. The aggregate is a max, so row order and duplicates do not affect it."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.ends = Table(spark, f"{location}/ends", LATEST_READINGS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_reading = F.max(struct("ts", "value_id", "value", "utc_offset")).alias(
            "newest"
        )
        latest_df = (
            coerce_odm1(stream)
            .filter(is_clean())
            .groupBy(*ODM1_SERIES_KEY)
            .agg(latest_reading)
        )
        return latest_df.select(
            *ODM1_SERIES_KEY, "newest.ts", "newest.value", "newest.utc_offset"
        ).toDF(*LATEST_READINGS_SCHEMA.names)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.ends.upsert(materialize(batch), ODM1_SERIES_KEY)

    def read(self) -> DataFrame:
        return self.ends.read()
