"""Build catalog rows from the ODM2 database."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from stillwell.catalog.links import EXAMPLE_LINK_TEMPLATES, LinkTemplates
from stillwell.catalog.matches import (
    JoinResult,
    is_matched,
    level_columns,
    unit_columns,
)
from stillwell.functions.keys import uuid_key
from stillwell.functions.text import fill_template
from stillwell.schemas import CATALOG_COMMON_SCHEMA, ODM2_SOURCE, conform_to_schema
from stillwell.sources.lookups import Lookups
from stillwell.sources.tables import Sources

# ODM2 does not store these catalog columns, so every ODM2 series gets the same values.
CONSTANT_COLUMNS = {
    "source_data_service_id": 1,
    "network": "Community",
    "variable_level": "Common",
    "value_type": "Field Observation",
    "is_active": 1,
}


def odm2_catalog(
    sources: Sources, links: LinkTemplates = EXAMPLE_LINK_TEMPLATES
) -> DataFrame:
    """Build one catalog row per non-empty time-series result and deployment participant, with its organization."""
    source_url = fill_template(
        links.odm2,
        site_code=col("site.site_code"),
        variable_code=col("variable.variable_code"),
        method_id=col("action.method_id"),
        organization_id=col("deployer.organization_id"),
        level_code=col("processing_level.code"),
    )
    series_id = uuid_key(col("result.result_uuid"))
    valid_df = join_odm2_metadata(sources).complete()
    catalog_df = valid_df.select(
        *[
            f"site.{name}"
            for name in ("site_code", "site_name", "latitude", "longitude", "site_type")
        ],
        *[
            f"variable.{name}"
            for name in (
                "variable_code",
                "variable_name",
                "general_category",
                "no_data_value",
            )
        ],
        *unit_columns("unit", "variable_units"),
        *unit_columns("time_unit", "time_support_units"),
        *level_columns("processing_level"),
        *[lit(value).alias(name) for name, value in CONSTANT_COLUMNS.items()],
        "action.begin_date_time",
        "action.end_date_time",
        "deployer.source_organization",
        "deployer.source_description",
        "latest.date_last_updated",
        col("action.begin_date_time_utc_offset").alias("utc_offset"),
        col("method.detail").alias("method_description"),
        col("result.sampled_medium_cv").alias("sample_medium"),
        col("result.aggregation_statistic_cv").alias("data_type"),
        col("result.intended_time_spacing").alias("time_support"),
        col("result.value_count").alias("number_observations"),
        lower("result.result_uuid").alias("result_uuid"),
        series_id.alias("series_id"),
        source_url.alias("source_url"),
        links.store_url(series_id).alias("store_url"),
    )
    return conform_to_schema(catalog_df, CATALOG_COMMON_SCHEMA)


def join_odm2_metadata(sources: Sources) -> JoinResult:
    """Left-join every ODM2 result to its metadata. Only the time spacing unit is optional."""
    lookups = Lookups(sources, lit(ODM2_SOURCE))
    variables_df = sources["odm_variables"].filter(col("source_name") == ODM2_SOURCE)
    sites_df = sources["odm_sites"].filter(col("source_name") == ODM2_SOURCE)
    latest_times_df = sources.newest_times()
    organizations_df = _get_action_organizations(sources["odm2_action_by"], lookups)
    joined_df = (
        sources["odm2_results"]
        .alias("result")
        .join(
            variables_df.alias("variable"),
            col("variable.variable_id") == col("result.variable_id"),
            "left",
        )
        .transform(lookups.attach, "unit", "result.units_id")
        .transform(lookups.attach, "processing_level", "result.processing_level_id")
        .join(
            sites_df.alias("site"),
            col("site.site_id") == col("result.sampling_feature_id"),
            "left",
        )
        .join(
            sources["odm2_actions"].alias("action"),
            col("action.action_id") == col("result.action_id"),
            "left",
        )
        .transform(lookups.attach, "method", "action.method_id")
        .join(
            organizations_df.alias("deployer"),
            col("deployer.action_id") == col("result.action_id"),
            "left",
        )
        .join(
            latest_times_df.alias("latest"),
            col("latest.result_id") == col("result.result_id"),
            "left",
        )
        .transform(
            lookups.attach,
            "unit",
            "result.intended_time_spacing_units_id",
            alias="time_unit",
        )
    )
    requirements = {
        "count": col("result.value_count") > 0,
        "not_time_series": col("result.is_time_series"),
        "variable": is_matched("variable.variable_id"),
        "site": is_matched("site.site_id"),
        "unit": is_matched("unit.entry_id"),
        "level": is_matched("processing_level.entry_id"),
        "action": is_matched("action.action_id"),
        "method": is_matched("method.entry_id"),
        "organization": is_matched("deployer.action_id"),
        "no_values": is_matched("latest.result_id"),
    }
    return JoinResult(joined_df, requirements)


def _get_action_organizations(action_by_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the organization of each action participant. Organizations are not deduplicated within an action."""
    return (
        action_by_df.alias("participant")
        .transform(lookups.attach, "affiliation", "participant.affiliation_id")
        .transform(lookups.attach, "organization", "affiliation.parent_id")
        .filter(is_matched("organization.entry_id"))
        .select(
            "participant.action_id",
            col("organization.entry_id").alias("organization_id"),
            col("organization.name").alias("source_organization"),
            col("organization.detail").alias("source_description"),
        )
    )
