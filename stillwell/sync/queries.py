"""Run loads and load audits on a folder of exported tables. Loads write to a scratch store."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stillwell.catalog.feed import feed_catalog
from stillwell.catalog.published import ALL_SOURCE_KINDS, RELATIONAL_SOURCE_KINDS
from stillwell.operators.joins import union_all
from stillwell.points.reads import latest_timestamps
from stillwell.points.store import (
    POINT_KEY_WITH_OFFSET,
    PointStore,
    create_scratch_store,
)
from stillwell.reports import Reports
from stillwell.sources.tables import Sources
from stillwell.storage.scratch import new_scratch_path
from stillwell.storage.table import Table
from stillwell.sync import blocked, cleaning, gauges, relational
from stillwell.sync.catalogued import catalog_for_sync, write_load_reports, sync_catalog
from stillwell.sync.intake import IngestSource, compute_watermarks
from stillwell.sync.load import LoadResult, load_all


def release_blocked_series(
    spark: SparkSession, folder: str, now: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Quarantine future-dated points, load their series' missed readings and return the state of every point."""
    sources = Sources.from_folder(spark, folder)
    store = create_scratch_store(spark, folder)
    recovery_result = blocked.recover_blocked_series(
        store, _build_relational_ingest_sources(sources), future_after=now
    )
    return blocked.point_states(
        store, write_load_reports(recovery_result, Reports(spark))
    )


def upsert_points(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all clean ODM2 readings, with the UTC offset as part of the merge key, and return the stored points."""
    sources = Sources.from_folder(spark, folder)
    store = create_scratch_store(spark, folder)
    upload_source = relational.build_upload_ingest_source(
        relational.get_result_keys(sources["odm2_results"]), sources["odm2_values"]
    )
    load_all(store, [upload_source], POINT_KEY_WITH_OFFSET)
    return store.read()


def store_parsed_series(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every values response under the series key derived from its header, and return the stored points."""
    store = create_scratch_store(spark, folder)
    document_source = gauges.build_header_keyed_batch(
        Sources.from_folder(spark, folder)["waterml_responses"]
    )
    write_load_reports(load_all(store, [document_source]), Reports(spark))
    return store.read()


def validate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Route the uploaded readings to a clean and a rejected table, then read both back and return their union."""
    clean_table = Table(
        spark, new_scratch_path(spark, "clean"), cleaning.CLEAN_READINGS_SCHEMA
    )
    rejected_table = Table(
        spark, new_scratch_path(spark, "rejected"), cleaning.REJECTED_READINGS_SCHEMA
    )
    cleaning.route_uploads(
        Sources.from_folder(spark, folder)["odm2_values"], clean_table, rejected_table
    )
    return union_all([clean_table.read(), rejected_table.read().drop("data_value")])


def find_missing_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gauge series for which a sync would load no points, with the reason."""
    sources = Sources.from_folder(spark, folder)
    fetches = gauges.LatestFetches.find(
        gauges.feed_work_list(feed_catalog(sources)), sources["waterml_responses"]
    )
    return fetches.without_points(
        compute_watermarks(latest_timestamps(sources["stored_points"]))
    )


def collect_errors_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the fetch error messages of each gauge series."""
    sources = Sources.from_folder(spark, folder)
    return gauges.collect_fetch_errors(
        gauges.feed_work_list(feed_catalog(sources)), sources["waterml_responses"]
    )


def count_errors_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed fetches per gauge series and error message."""
    sources = Sources.from_folder(spark, folder)
    return gauges.count_fetch_errors(
        gauges.feed_work_list(feed_catalog(sources)), sources["waterml_responses"]
    )


def plan_feed_fetches(
    spark: SparkSession, folder: str, last_day: date = date(2024, 4, 1)
) -> DataFrame:
    """Build monthly requests for the data of each gauge series that is missing from the store."""
    sources = Sources.from_folder(spark, folder)
    work_list = gauges.feed_work_list(feed_catalog(sources))
    return gauges.monthly_requests(
        work_list, latest_timestamps(sources["stored_points"]), last_day
    )


def _build_relational_ingest_sources(sources: Sources) -> list[IngestSource]:
    return relational.build_relational_ingest_sources(
        catalog_for_sync(sources, RELATIONAL_SOURCE_KINDS), sources
    )
