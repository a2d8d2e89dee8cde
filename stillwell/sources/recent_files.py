"""Prune Parquet exports to the files that may contain readings eligible for loading.

Spark skips row groups on integer and string predicates, but not on ``timestamp_ntz``. Files are therefore pruned by the
max timestamp in their footers, and lagging series are filtered by ID within the remaining files.
"""

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)
from pyspark.sql.types import StructType

from stillwell.functions.times import epoch_hour, wall_clock
from stillwell.operators.joins import union_all
from stillwell.operators.pruning import LISTED_KEYS, is_in
from stillwell.sources.footers import max_timestamp_per_file
from stillwell.sources.resume import ReadingColumns
from stillwell.storage.files import SharedPath, uri_to_location
from stillwell.storage.scratch import materialize

# Ratio between the lags of consecutive cohorts, so ten years of lag yields about ten cohorts.
LAG_FACTOR = 4.0


@dataclass(frozen=True)
class WatermarkCohort:
    """Series with similar watermarks: the oldest ``mark``, if any, and a ``condition`` matching their eligible rows."""

    mark: datetime | None
    condition: Column


def read_recent(
    readings: DataFrame, location: str, columns: ReadingColumns, watermarks: DataFrame
) -> DataFrame:
    """Return the subset of ``readings``, the Parquet files at ``location``, that may be eligible given ``watermarks``.

    A file is scanned only for cohorts whose watermark is at or before its max timestamp. A new or long-inactive series
    therefore costs only a dictionary check on the old files, instead of reloading the history of every other series.
    """
    spark = readings.sparkSession
    cohorts = build_watermark_cohorts(materialize(watermarks), columns)
    files_by_cohort_count = defaultdict(list)
    for file, max_ts in max_timestamp_per_file(
        spark, readings.inputFiles(), columns.time
    ).items():
        if cohort_count := sum(
            None in (max_ts, cohort.mark) or cohort.mark <= max_ts for cohort in cohorts
        ):
            files_by_cohort_count[cohort_count].append(uri_to_location(file))

    reader = partition_aware_reader(spark, location, readings.schema)
    scans = [
        reader.parquet(*files).filter(
            reduce(or_, [cohort.condition for cohort in cohorts[:cohort_count]])
        )
        for cohort_count, files in files_by_cohort_count.items()
    ]
    return union_all([readings.limit(0), *scans])


def partition_aware_reader(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrameReader:
    """Return a reader that still discovers partition columns when reading a subset of the files at ``location``."""
    reader = spark.read.schema(schema)
    return (
        reader
        if SharedPath(spark, location).is_file()
        else reader.option("basePath", location)
    )


def build_watermark_cohorts(
    watermarks: DataFrame, columns: ReadingColumns
) -> list[WatermarkCohort]:
    """Bucket series by their lag behind the median watermark. Cohorts are sorted by watermark, nulls first."""
    watermark_hour = epoch_hour(col("mark"))
    median_hour = watermarks.agg(percentile_approx(watermark_hour, 0.5)).first()[0]
    lag_bucket = ceil(
        log(LAG_FACTOR, greatest(lit(median_hour) - watermark_hour, lit(1)))
    )
    bucketed = watermarks.withColumn(
        "lag", when(col("mark").isNull(), -1).otherwise(lag_bucket)
    )
    key_bounds = [array(F.min(name), F.max(name)).alias(name) for name in columns.key]
    bucket_stats = (
        bucketed.groupBy("lag")
        .agg(F.min("mark").alias("mark"), count("*").alias("series"), *key_bounds)
        .collect()
    )
    series_by_bucket = defaultdict(list)
    for row in bucketed.filter(
        is_in(
            "lag", [stats.lag for stats in bucket_stats if stats.series <= LISTED_KEYS]
        )
    ).collect():
        series_by_bucket[row.lag].append(row)

    cohorts = []
    for bucket in sorted(
        bucket_stats, key=lambda stats: (stats.mark is not None, stats.mark)
    ):
        if bucket.lag in series_by_bucket:
            predicates = [
                is_in(name, {row[name] for row in series_by_bucket[bucket.lag]})
                for name in columns.key
            ]
        else:
            predicates = [col(name).between(*bucket[name]) for name in columns.key]
        if bucket.mark is not None:
            predicates.insert(0, col(columns.time) >= wall_clock(bucket.mark))
        cohorts.append(WatermarkCohort(bucket.mark, reduce(and_, predicates)))
    return cohorts
