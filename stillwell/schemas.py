"""Declared schemas of every table that the library reads or publishes.

Timestamps are ``timestamp_ntz`` in local wall-clock time. UTC is the local time minus the offset in hours.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
TIME = TimestampNTZType()

# Composite key of an ODM1 series. These IDs are only meaningful within their own database.
ODM1_IDS = (
    "site_id",
    "variable_id",
    "method_id",
    "source_id",
    "quality_control_level_id",
)
ODM1_SERIES_KEY = ("source_name", *ODM1_IDS)

# The source_name of the ODM2 database in the tables that it shares with the ODM1 databases.
ODM2_SOURCE = "odm2"


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``. Missing columns become null and extra ones are dropped."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).limit(0), schema)


_ODM1_IDS_SCHEMA = build_schema(**dict.fromkeys(ODM1_IDS, LONG))
ODM1_KEY_SCHEMA = build_schema(build_schema(source_name=TEXT), _ODM1_IDS_SCHEMA)

ODM1_VALUES_SCHEMA = build_schema(
    build_schema(value_id=LONG),
    ODM1_KEY_SCHEMA,
    data_value=DOUBLE,
    local_date_time=TIME,
    utc_offset=DOUBLE,
)

ODM1_SERIES_SCHEMA = build_schema(
    series_no=LONG,
    source_name=TEXT,
    site_id=LONG,
    site_code=TEXT,
    site_name=TEXT,
    variable_id=LONG,
    variable_code=TEXT,
    variable_units_id=LONG,
    time_units_id=LONG,
    method_id=LONG,
    method_description=TEXT,
    source_id=LONG,
    organization=TEXT,
    source_description=TEXT,
    quality_control_level_id=LONG,
    begin_date_time=TIME,
    begin_date_time_utc=TIME,
    end_date_time=TIME,
    value_count=LONG,
)

ODM2_VALUES_SCHEMA = build_schema(
    value_id=LONG,
    result_id=LONG,
    data_value=TEXT,
    value_date_time=TIME,
    value_date_time_utc_offset=INT,
    export_no=INT,
)

ODM2_RESULTS_SCHEMA = build_schema(
    result_id=LONG,
    result_uuid=TEXT,
    sampling_feature_id=LONG,
    action_id=LONG,
    variable_id=LONG,
    units_id=LONG,
    processing_level_id=LONG,
    sampled_medium_cv=TEXT,
    value_count=LONG,
    is_time_series=BOOLEAN,
    aggregation_statistic_cv=TEXT,
    intended_time_spacing=DOUBLE,
    intended_time_spacing_units_id=LONG,
)

ODM2_ACTIONS_SCHEMA = build_schema(
    action_id=LONG,
    method_id=LONG,
    begin_date_time=TIME,
    end_date_time=TIME,
    begin_date_time_utc_offset=INT,
)

ODM2_ACTION_BY_SCHEMA = build_schema(
    bridge_id=LONG, action_id=LONG, affiliation_id=LONG
)

ODM_SITES_SCHEMA = build_schema(
    site_id=LONG,
    source_name=TEXT,
    site_code=TEXT,
    site_name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    state=TEXT,
    county=TEXT,
    site_type=TEXT,
)

ODM_VARIABLES_SCHEMA = build_schema(
    variable_id=LONG,
    source_name=TEXT,
    variable_code=TEXT,
    variable_name=TEXT,
    sample_medium=TEXT,
    value_type=TEXT,
    data_type=TEXT,
    general_category=TEXT,
    time_support=DOUBLE,
    no_data_value=DOUBLE,
)

# An entry applies to every database unless the optional source_name scopes it to one.
ODM_LOOKUPS_SCHEMA = build_schema(
    kind=TEXT,
    entry_id=LONG,
    code=TEXT,
    name=TEXT,
    detail=TEXT,
    parent_id=LONG,
    source_name=TEXT,
)

RESPONSES_SCHEMA = build_schema(
    response_id=LONG,
    fetched_at=TIME,
    request_type=TEXT,
    url=TEXT,
    status=INT,
    body=TEXT,
    error=TEXT,
)

POINTS_SCHEMA = build_schema(series_id=TEXT, ts=TIME, value=DOUBLE, utc_offset=DOUBLE)

_SERIES_DESCRIPTION_SCHEMA = build_schema(
    source_data_service_id=LONG,
    network=TEXT,
    site_code=TEXT,
    site_name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    state=TEXT,
    county=TEXT,
    site_type=TEXT,
    variable_code=TEXT,
    variable_name=TEXT,
    variable_level=TEXT,
    method_description=TEXT,
    variable_units_name=TEXT,
    variable_units_type=TEXT,
    variable_units_abbreviation=TEXT,
    sample_medium=TEXT,
    value_type=TEXT,
    data_type=TEXT,
    general_category=TEXT,
    time_support=DOUBLE,
    time_support_units_name=TEXT,
    time_support_units_type=TEXT,
    time_support_units_abbreviation=TEXT,
    quality_control_level_code=TEXT,
    quality_control_level_definition=TEXT,
    quality_control_level_explanation=TEXT,
    source_organization=TEXT,
    source_description=TEXT,
    begin_date_time=TIME,
    end_date_time=TIME,
    utc_offset=INT,
    number_observations=LONG,
    date_last_updated=TIME,
    is_active=INT,
    source_url=TEXT,
)

FEED_SERIES_SCHEMA = build_schema(
    _SERIES_DESCRIPTION_SCHEMA, result_uuid=TEXT, no_data_value=DOUBLE
)

# Catalog columns common to all sources. ODM1 rows add their IDs, and a rebuild assigns every row a catalog_id.
CATALOG_COMMON_SCHEMA = build_schema(
    _SERIES_DESCRIPTION_SCHEMA,
    store_url=TEXT,
    result_uuid=TEXT,
    series_id=TEXT,
    no_data_value=DOUBLE,
)
CATALOG_SCHEMA = build_schema(CATALOG_COMMON_SCHEMA, _ODM1_IDS_SCHEMA)
NUMBERED_CATALOG_SCHEMA = build_schema(build_schema(catalog_id=LONG), CATALOG_SCHEMA)

SOURCE_SCHEMAS = {
    "odm1_values": ODM1_VALUES_SCHEMA,
    "odm1_series": ODM1_SERIES_SCHEMA,
    "odm2_values": ODM2_VALUES_SCHEMA,
    "odm2_results": ODM2_RESULTS_SCHEMA,
    "odm2_actions": ODM2_ACTIONS_SCHEMA,
    "odm2_action_by": ODM2_ACTION_BY_SCHEMA,
    "odm_sites": ODM_SITES_SCHEMA,
    "odm_variables": ODM_VARIABLES_SCHEMA,
    "odm_lookups": ODM_LOOKUPS_SCHEMA,
    "feed_series": FEED_SERIES_SCHEMA,
    "waterml_responses": RESPONSES_SCHEMA,
    "stored_points": POINTS_SCHEMA,
}
