"""Hourly statistics of every ODM1 series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct

from stillwell.analytics.measurements import filter_finite_readings
from stillwell.functions.numbers import NO_DATA
from stillwell.functions.times import floor_to_hour, is_plausible_offset, to_utc
from stillwell.operators.sizing import estimate_task_count
from stillwell.schemas import (
    DOUBLE,
    LONG,
    ODM1_KEY_SCHEMA,
    ODM1_SERIES_KEY,
    TEXT,
    TIME,
    build_schema,
)
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table
from stillwell.streaming.job import StreamJob

_HOUR_KEY = [*ODM1_SERIES_KEY, "hour_utc"]
_READING_KEY = ["source_name", "value_id"]
_TOTALS_SCHEMA = build_schema(
    ODM1_KEY_SCHEMA,
    hour_utc=TIME,
    readings=LONG,
    min_value=DOUBLE,
    max_value=DOUBLE,
    value_sum=DOUBLE,
)
_COUNTED_IDS_SCHEMA = build_schema(source_name=TEXT, value_id=LONG, hour_utc=TIME)


class HourlyStatistics(StreamJob):
    """Maintains count, min, max and mean per series and UTC hour, deduplicating redelivered rows.

    A duplicate can arrive arbitrarily late, so the IDs of all processed rows must be retained. They are stored in a
    table instead of Spark's state store, which would grow with every reading. Both tables are clustered by their keys,
    so a batch reads only the files within its months and key ranges, and rewrites only those with an updated hour.

    Rows with the same ``source_name`` and ``value_id`` are duplicates and share a series and hour. A single shuffle
    therefore covers deduplication, hourly aggregation and partitioning of the output files.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.totals = Table(
            spark,
            f"{location}/totals",
            _TOTALS_SCHEMA,
            month_of="hour_utc",
            cluster_by=_HOUR_KEY,
        )
        self.counted = Table(
            spark,
            f"{location}/counted",
            _COUNTED_IDS_SCHEMA,
            month_of="hour_utc",
            cluster_by=_READING_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        offset = col("utc_offset")
        valid_readings = filter_finite_readings(stream).filter(
            is_plausible_offset(offset) & (col("data_value") != NO_DATA)
        )
        hour = floor_to_hour(to_utc(col("local_date_time"), offset))
        return valid_readings.select(
            "value_id", *ODM1_SERIES_KEY, hour.alias("hour_utc"), "data_value"
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if self.counted.has_reached(batch_id):
            return
        new_readings = materialize(batch)
        processed_ids = self.counted.read_near(new_readings)
        has_processed_months = bool(processed_ids.inputFiles())
        if has_processed_months:
            new_readings = materialize(
                new_readings.join(processed_ids, _READING_KEY, "left_anti")
            )
        # A task holds each reading twice: once for deduplication and once for the hourly aggregation.
        num_tasks = estimate_task_count(self.spark, 2 * new_readings.count())

        if not self.totals.has_reached(batch_id):
            totals = _hourly_totals(self.totals.ranged(new_readings, num_tasks))
            if has_processed_months:
                self.totals.upsert(
                    materialize(totals),
                    _HOUR_KEY,
                    combine=_merge_totals,
                    position=batch_id,
                )
            else:
                self.totals.append(totals, batch_id, is_ranged=True)
        new_ids = self.counted.ranged(
            new_readings.select(_COUNTED_IDS_SCHEMA.names), num_tasks
        )
        self.counted.append(new_ids.distinct(), batch_id, is_ranged=True)

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            .withColumn("mean_value", col("value_sum") / col("readings"))
            .drop("value_sum")
        )


def _hourly_totals(readings: DataFrame) -> DataFrame:
    by_hour = readings.dropDuplicates(["month", *_HOUR_KEY, "value_id"]).groupBy(
        "month", *_HOUR_KEY
    )
    return by_hour.agg(
        count("*").alias("readings"),
        F.min("data_value").alias("min_value"),
        F.max("data_value").alias("max_value"),
        F.sum("data_value").alias("value_sum"),
    ).drop("month")


def _merge_totals(old: Column, new: Column) -> Column:
    return struct(
        (old.readings + new.readings).alias("readings"),
        least(old.min_value, new.min_value).alias("min_value"),
        greatest(old.max_value, new.max_value).alias("max_value"),
        (old.value_sum + new.value_sum).alias("value_sum"),
    )
