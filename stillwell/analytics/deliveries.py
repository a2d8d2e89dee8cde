"""Completeness and duplicate-timestamp checks on readings in the source databases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    lit,
    max_by,
    min_by,
    try_element_at,
)

from stillwell.analytics.measurements import filter_finite_readings
from stillwell.functions.numbers import floor_div
from stillwell.functions.text import first_matching_label
from stillwell.functions.times import MICROS_PER_SECOND, epoch_micros
from stillwell.operators.joins import join_lookup
from stillwell.schemas import ODM1_SERIES_KEY, ODM2_SOURCE
from stillwell.sources.lookups import Lookups
from stillwell.sources.tables import Sources
from stillwell.sync.cleaning import coerce_odm2, is_clean

SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}
MAX_SPACING_SECONDS = 1_000_000_000


def completeness(sources: Sources) -> DataFrame:
    """Compute the fraction of expected time slots filled for each ODM2 result, from its first reading to its last."""
    lookups = Lookups(sources, lit(ODM2_SOURCE))
    unit_seconds = create_map(
        *[lit(item) for entry in SECONDS_PER_UNIT.items() for item in entry]
    )
    spacing = F.round(
        col("intended_time_spacing") * try_element_at(unit_seconds, col("unit.name"))
    )
    spacings = (
        lookups.attach(
            sources["odm2_results"], "unit", "intended_time_spacing_units_id"
        )
        .filter(spacing.between(1, MAX_SPACING_SECONDS))
        .select("result_id", spacing.cast("long").alias("spacing_seconds"))
    )
    readings = (
        coerce_odm2(sources["odm2_values"]).filter(is_clean()).select("result_id", "ts")
    )
    slot = floor_div(
        epoch_micros(col("ts")), col("spacing_seconds") * MICROS_PER_SECOND
    )
    return (
        join_lookup(readings, spacings, ["result_id"])
        .withColumn("slot", slot)
        .groupBy("result_id", "spacing_seconds")
        .agg(
            (F.max("slot") - F.min("slot") + 1).alias("expected_slots"),
            count_distinct("slot").alias("filled_slots"),
        )
        .withColumn("completeness", col("filled_slots") / col("expected_slots"))
    )


def find_overwritten_readings(values: DataFrame) -> DataFrame:
    """Find local timestamps at which an ODM1 series has multiple readings. The store keeps only the last one.

    ``cause`` is ``clock_change`` if the UTC offsets differ, ``correction`` if the values differ, otherwise ``resend``.
    """
    cause_columns = {"clock_change": "utc_offset", "correction": "data_value"}
    cause = first_matching_label(
        {
            label: F.min(column) < F.max(column)
            for label, column in cause_columns.items()
        },
        "resend",
    )
    return (
        filter_finite_readings(values)
        .distinct()
        .groupBy(*ODM1_SERIES_KEY, "local_date_time")
        .agg(
            count("*").alias("readings"),
            cause.alias("cause"),
            min_by("data_value", "value_id").alias("first_value"),
            max_by("data_value", "value_id").alias("kept_value"),
        )
        .filter(col("readings") > 1)
    )
