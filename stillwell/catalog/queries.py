"""Catalog jobs that read a folder of exported tables and write any output to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from stillwell.catalog import audits, sites
from stillwell.catalog.feed import feed_catalog
from stillwell.catalog.odm1 import odm1_catalog, unregistered_databases
from stillwell.catalog.odm2 import odm2_catalog
from stillwell.catalog.published import (
    PublishedCatalog,
    build_combined_catalog,
    rows_per_network,
)
from stillwell.reports import Reports
from stillwell.schemas import CATALOG_SCHEMA, CATALOG_COMMON_SCHEMA
from stillwell.sources.tables import Sources, read_feed_list, table_location
from stillwell.storage.scratch import new_scratch_path


def build_odm1_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the registered ODM1 databases into catalog rows, and report the unregistered ones."""
    sources = Sources.from_folder(spark, folder)
    Reports(spark).write("unregistered_databases", unregistered_databases(sources))
    return (
        _publish(odm1_catalog(sources).orderBy("site_code", "variable_code"))
        .read()
        .select(CATALOG_SCHEMA.names)
    )


def build_odm2_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the ODM2 database into catalog rows."""
    return (
        _publish(odm2_catalog(Sources.from_folder(spark, folder)))
        .read()
        .select(CATALOG_COMMON_SCHEMA.names)
    )


def load_feed_catalog(
    spark: SparkSession, folder: str, feed_list: str | None = None
) -> DataFrame:
    """Overwrite the catalog with the external gauge series from the folder's table or a CSV or JSON file."""
    gauges_df = read_feed_list(
        spark, feed_list or table_location(folder, "feed_series")
    )
    sources = Sources.empty(spark).with_tables(feed_series=gauges_df)
    return _publish(feed_catalog(sources)).read().select(CATALOG_COMMON_SCHEMA.names)


def refresh_catalog(
    spark: SparkSession, folder: str, allow_empty: bool = False
) -> DataFrame:
    """Rebuild the full catalog, assign catalog IDs and report row counts per network."""
    catalog = PublishedCatalog(spark, new_scratch_path(spark, "catalog"))
    catalog.refresh(Sources.from_folder(spark, folder), allow_empty=allow_empty)
    Reports(spark).write("rows_per_network", rows_per_network(catalog.read()))
    return catalog.read()


def update_catalog_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Update the manually maintained time ranges and counts of the gauge rows from the stored points."""
    sources = Sources.from_folder(spark, folder)
    catalog = _publish(feed_catalog(sources))
    catalog.update_extents(sources["stored_points"])
    return catalog.read().select(CATALOG_COMMON_SCHEMA.names)


def assign_wof_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store key, store URL and legacy unencoded key of every ODM1 series."""
    return audits.build_odm1_keys(Sources.from_folder(spark, folder))


def series_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find ODM1 series with colliding keys, which would overwrite each other's points."""
    return audits.find_key_collisions(Sources.from_folder(spark, folder)["odm1_series"])


def catalog_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source series excluded from the catalog, with the reason."""
    return audits.find_excluded_series(Sources.from_folder(spark, folder))


def list_unregistered_databases(spark: SparkSession, folder: str) -> DataFrame:
    """List the ODM1 databases that are excluded entirely because they have no network entry."""
    return unregistered_databases(Sources.from_folder(spark, folder))


def audit_recorded_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the recorded counts and time ranges of the ODM1 series with their actual readings."""
    sources = Sources.from_folder(spark, folder)
    return audits.compare_recorded_to_actual(
        sources["odm1_series"], sources["odm1_values"]
    )


def nearest_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest active external gauge within 25 km of each sensor site."""
    sources = Sources.from_folder(spark, folder)
    return sites.find_nearest_gauges(sources["odm_sites"], sources["feed_series"])


def colocated_site_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group sites into connected components, linking sites that are at most 250 m apart."""
    sources = Sources.from_folder(spark, folder)
    return sites.group_colocated_sites(sources["odm_sites"], sources["feed_series"])


def _publish(df: DataFrame) -> PublishedCatalog:
    catalog = PublishedCatalog(
        df.sparkSession, new_scratch_path(df.sparkSession, "catalog")
    )
    catalog.replace(df)
    return catalog
