"""Store queries and maintenance jobs over a folder of exported tables. Changes are applied to a scratch store."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.catalog.audits import build_odm1_keys
from stillwell.catalog.odm1 import odm1_catalog
from stillwell.catalog.published import build_combined_catalog
from stillwell.functions.keys import wof_key
from stillwell.operators.joins import union_all
from stillwell.points import reads, upkeep
from stillwell.points.downloads import DownloadExport
from stillwell.points.store import create_scratch_store
from stillwell.sources.tables import Sources
from stillwell.storage.scratch import new_scratch_path

AUTUMN_CLOCK_CHANGE = datetime(2023, 11, 5)
SPRING_CLOCK_CHANGE = datetime(2024, 3, 10)
END_OF_SEASON = datetime(2024, 4, 1)

# Maps each request name to its variable code and exclusive time bounds.
RANGE_REQUESTS = {
    "between": ("Stage.m", AUTUMN_CLOCK_CHANGE, SPRING_CLOCK_CHANGE),
    "after": ("WTemp", SPRING_CLOCK_CHANGE, None),
    "before": ("Flow_cms", None, SPRING_CLOCK_CHANGE),
    "all": ("AirT_avg", None, None),
}


def series_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last stored point of each series."""
    return reads.first_and_last_points(
        Sources.from_folder(spark, folder)["stored_points"]
    )


def mask_no_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored points with catalogued no-data values replaced by null."""
    sources = Sources.from_folder(spark, folder)
    return reads.nullify_no_data(
        sources["stored_points"], build_combined_catalog(sources)
    )


def series_freshness(
    spark: SparkSession, folder: str, now: datetime = END_OF_SEASON
) -> DataFrame:
    """Classify each active series as fresh, stale, never loaded or blocked by a future timestamp."""
    sources = Sources.from_folder(spark, folder)
    return reads.freshness(
        build_combined_catalog(sources),
        reads.latest_timestamps(sources["stored_points"]),
        now,
    )


def drop_series(spark: SparkSession, folder: str) -> DataFrame:
    """Drop every series that is no longer in the catalog and return the remaining points."""
    store = create_scratch_store(spark, folder)
    store.drop(
        upkeep.find_orphaned_series(
            store.read(), build_combined_catalog(Sources.from_folder(spark, folder))
        )
    )
    return store.read()


def rekey_legacy_series(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate points from legacy unencoded keys to the current keys and return the store's contents."""
    store = create_scratch_store(spark, folder)
    store.move(
        upkeep.plan_key_migrations(build_odm1_keys(Sources.from_folder(spark, folder)))
    )
    return store.read()


def export_series_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored ODM1 series as CSV files and read them back."""
    sources = Sources.from_folder(spark, folder)
    downloads = DownloadExport(spark, new_scratch_path(spark, "downloads"))
    downloads.export(sources["stored_points"], odm1_catalog(sources))
    return downloads.read()
