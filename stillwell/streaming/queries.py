"""Run streaming jobs to completion on a folder of exported tables. Tables and checkpoints go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from stillwell.catalog.feed import feed_catalog
from stillwell.catalog.odm2 import odm2_catalog
from stillwell.schemas import SOURCE_SCHEMAS
from stillwell.sources.tables import Sources, table_location
from stillwell.storage.scratch import materialize, new_scratch_path
from stillwell.streaming.documents import DocumentSync
from stillwell.streaming.exports import ExportSync, LateReadings, backfill
from stillwell.streaming.hourly import HourlyStatistics
from stillwell.streaming.job import read_stream
from stillwell.streaming.series_end import LatestReadingsJob
from stillwell.streaming.sessions import ReportingSessions
from stillwell.sync.gauges import feed_work_list
from stillwell.sync.relational import build_odm2_work_list


def stream_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Load the logger exports sequentially and return the stored points."""
    job = ExportSync(
        spark, new_scratch_path(spark, "store"), _logger_work_list(spark, folder)
    )
    return job.catch_up(_read_table_stream(spark, folder, "odm2_values"))


def stream_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logger readings that were older than their series' watermark when their export arrived."""
    job = LateReadings(
        spark, new_scratch_path(spark, "late"), _logger_work_list(spark, folder)
    )
    return job.catch_up(_read_table_stream(spark, folder, "odm2_values")).drop(
        "utc_offset"
    )


def backfill_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the late readings of all exports into the store and return the changed points."""
    work_list = materialize(_logger_work_list(spark, folder))
    sync_job = ExportSync(spark, new_scratch_path(spark, "store"), work_list)
    late_job = LateReadings(spark, new_scratch_path(spark, "late"), work_list)
    for query in [
        job.start(_read_table_stream(spark, folder, "odm2_values"))
        for job in (sync_job, late_job)
    ]:
        query.awaitTermination()
    return backfill(sync_job.store, late_job.backfill)


def stream_series_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading of every ODM1 series."""
    return LatestReadingsJob(spark, new_scratch_path(spark, "ends")).catch_up(
        _read_table_stream(spark, folder, "odm1_values")
    )


def stream_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load every gauge document and return the stored points. Later fetches overwrite earlier values."""
    work_list = feed_work_list(feed_catalog(Sources.from_folder(spark, folder)))
    job = DocumentSync(spark, new_scratch_path(spark, "store"), work_list)
    return job.catch_up(_read_table_stream(spark, folder, "waterml_responses"))


def stream_hourly_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return statistics for every ODM1 series by UTC hour."""
    return HourlyStatistics(spark, new_scratch_path(spark, "hourly")).catch_up(
        _read_table_stream(spark, folder, "odm1_values")
    )


def stream_reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions in which each logger site reported at least every three hours."""
    job = ReportingSessions(
        spark,
        new_scratch_path(spark, "sessions"),
        Sources.from_folder(spark, folder)["odm2_results"],
    )
    return job.catch_up(_read_table_stream(spark, folder, "odm2_values"))


def _read_table_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return read_stream(
        spark, table_location(folder, table_name), SOURCE_SCHEMAS[table_name]
    )


def _logger_work_list(spark: SparkSession, folder: str) -> DataFrame:
    sources = Sources.from_folder(spark, folder)
    return build_odm2_work_list(odm2_catalog(sources), sources)
