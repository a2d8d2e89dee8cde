"""Catalog rows from the manually maintained list of external gauge series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stillwell.catalog.links import EXAMPLE_LINK_TEMPLATES, LinkTemplates
from stillwell.functions.keys import gauge_key
from stillwell.schemas import CATALOG_COMMON_SCHEMA
from stillwell.sources.tables import Sources


def feed_catalog(
    sources: Sources, links: LinkTemplates = EXAMPLE_LINK_TEMPLATES
) -> DataFrame:
    """Return every ``feed_series`` row with its series key and store URL added and its other values unchanged."""
    key = gauge_key(
        col("site_name"),
        col("variable_code"),
        col("source_data_service_id"),
        col("source_url"),
    )
    keyed_series = sources["feed_series"].withColumn("series_id", key)
    return keyed_series.withColumn(
        "store_url", links.store_url(col("series_id"))
    ).select(CATALOG_COMMON_SCHEMA.names)
