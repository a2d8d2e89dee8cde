"""Shared filters and joins for selecting valid measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stillwell.functions.numbers import SENTINELS, is_finite
from stillwell.operators.joins import join_lookup

SERIES_KEY = ["series_id"]
SITE_KEY = ["source_name", "site_id"]

# Absorbs floating-point error so that values exactly on a boundary are classified consistently.
TOLERANCE = 1e-9


def measured_points(points: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``series_id``, ``ts``, ``value`` and any ``extra_cols`` from points with a finite, non-sentinel value."""
    value = col("value")
    return points.filter(is_finite(value) & ~value.isin(*SENTINELS)).select(
        "series_id", "ts", "value", *extra_cols
    )


def filter_finite_readings(values: DataFrame) -> DataFrame:
    """Keep ODM1 rows with a timestamp, a finite value and a finite UTC offset. Sentinel values are not removed."""
    has_timestamp = col("local_date_time").isNotNull()
    return values.filter(
        has_timestamp & is_finite(col("data_value")) & is_finite(col("utc_offset"))
    )


def join_variables(
    values: DataFrame, variables: DataFrame, *variable_names: str
) -> DataFrame:
    """Join ``variable_name`` and ``no_data_value`` onto ODM1 rows, keeping only ``variable_names`` if any are given."""
    join_key = ["source_name", "variable_id"]
    if variable_names:
        variables = variables.filter(col("variable_name").isin(*variable_names))
    return join_lookup(
        values, variables.select(*join_key, "variable_name", "no_data_value"), join_key
    )
