"""Build catalog rows from the ODM1 databases."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from stillwell.catalog.links import EXAMPLE_LINK_TEMPLATES, LinkTemplates
from stillwell.catalog.matches import (
    JoinResult,
    is_matched,
    level_columns,
    unit_columns,
)
from stillwell.functions.keys import wof_key
from stillwell.functions.text import fill_template
from stillwell.functions.times import epoch_hour
from stillwell.schemas import CATALOG_SCHEMA, ODM1_IDS
from stillwell.sources.lookups import Lookups
from stillwell.sources.tables import Sources

_SERIES_COLUMNS = (
    "site_code",
    "site_name",
    "method_description",
    "source_description",
    "begin_date_time",
    "end_date_time",
    *ODM1_IDS,
)
_SITE_COLUMNS = ("latitude", "longitude", "state", "county", "site_type")
_VARIABLE_COLUMNS = (
    "variable_code",
    "variable_name",
    "sample_medium",
    "value_type",
    "data_type",
    "general_category",
    "time_support",
    "no_data_value",
)


def odm1_catalog(
    sources: Sources, links: LinkTemplates = EXAMPLE_LINK_TEMPLATES
) -> DataFrame:
    """Build one catalog row per series and combination of matching metadata, for series with a positive value count.

    Every metadata join must match, so the network and variable-level lookups also act as allow-lists.
    """
    source_url = fill_template(
        links.odm1,
        service_path=col("network.detail"),
        site_code=col("series.site_code"),
        variable_code=col("series.variable_code"),
        method_id=col("series.method_id"),
        source_id=col("series.source_id"),
        level_id=col("series.quality_control_level_id"),
    )
    utc_offset = epoch_hour(col("series.begin_date_time")) - epoch_hour(
        col("series.begin_date_time_utc")
    )
    valid_df = join_odm1_metadata(sources).complete()
    catalog_df = valid_df.select(
        *[f"series.{name}" for name in _SERIES_COLUMNS],
        *[f"site.{name}" for name in _SITE_COLUMNS],
        *[f"variable.{name}" for name in _VARIABLE_COLUMNS],
        *unit_columns("unit", "variable_units"),
        *unit_columns("time_unit", "time_support_units"),
        *level_columns("qc_level"),
        col("network.entry_id").alias("source_data_service_id"),
        col("network.name").alias("network"),
        col("variable_level.name").alias("variable_level"),
        col("series.organization").alias("source_organization"),
        col("series.value_count").alias("number_observations"),
        col("series.end_date_time").alias("date_last_updated"),
        utc_offset.alias("utc_offset"),
        source_url.alias("source_url"),
        lit(1).alias("is_active"),
        lit(str(uuid.UUID(int=0))).alias("result_uuid"),
    )
    keyed_df = catalog_df.withColumn("series_id", wof_key()).withColumn(
        "store_url", links.store_url(col("series_id"))
    )
    return keyed_df.select(CATALOG_SCHEMA.names)


def join_odm1_metadata(sources: Sources) -> JoinResult:
    """Left-join every ODM1 series to its metadata."""
    lookups = Lookups(sources, col("series.source_name"))
    joined_df = (
        sources["odm1_series"]
        .alias("series")
        .join(
            sources["odm_variables"].alias("variable"),
            _series_join_condition("variable", "variable_id"),
            "left",
        )
        .transform(lookups.attach, "network", "series.source_name", by="code")
        .transform(lookups.attach, "unit", "series.variable_units_id")
        .transform(lookups.attach, "unit", "series.time_units_id", alias="time_unit")
        .transform(lookups.attach, "qc_level", "series.quality_control_level_id")
        .transform(
            lookups.attach, "variable_level", "variable.variable_code", by="code"
        )
        .join(
            sources["odm_sites"].alias("site"),
            _series_join_condition("site", "site_id"),
            "left",
        )
    )
    requirements = {
        "count": col("series.value_count") > 0,
        "network": is_matched("network.code"),
        "variable": is_matched("variable.variable_id"),
        "site": is_matched("site.site_id"),
        "unit": is_matched("unit.entry_id"),
        "time_unit": is_matched("time_unit.entry_id"),
        "level": is_matched("qc_level.entry_id"),
        "variable_level": is_matched("variable_level.code"),
    }
    return JoinResult(joined_df, requirements)


def networks(sources: Sources) -> DataFrame:
    """Return the lookup table mapping each ODM1 database (``source_name``) to its ``network`` and service ID."""
    networks_df = sources["odm_lookups"].filter(col("kind") == "network")
    return networks_df.select(
        col("code").alias("source_name"),
        col("name").alias("network"),
        col("entry_id").alias("source_data_service_id"),
    )


def unregistered_databases(sources: Sources) -> DataFrame:
    """Return each ``source_name`` with no network entry and its count of ``series`` excluded from the catalog."""
    series_counts_df = (
        sources["odm1_series"].groupBy("source_name").agg(count("*").alias("series"))
    )
    return series_counts_df.join(networks(sources), "source_name", "left_anti")


def _series_join_condition(alias: str, join_key: str) -> Column:
    same_database = col(f"{alias}.source_name") == col("series.source_name")
    return same_database & (col(f"{alias}.{join_key}") == col(f"series.{join_key}"))
