"""Resample and pivot series onto a common hourly grid."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lead,
    max_by,
    min_by,
    nullif,
    sequence,
    struct,
    when,
)

from stillwell.analytics.measurements import (
    SITE_KEY,
    filter_finite_readings,
    join_variables,
)
from stillwell.functions.numbers import floor_div
from stillwell.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    floor_to_hour,
    hour_start,
    to_utc,
)

# Maps each column of the wide site table to its source variable name.
MAIN_VARIABLES = {
    "stage": "Stage",
    "discharge": "Discharge",
    "water_temperature": "Water temperature",
    "conductance": "Conductance",
    "air_temperature": "Air temperature",
}

_HOURS_PER_BLOCK = 1_000


def resample(points: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each series to whole hours, interpolating linearly between points at most ``max_gap_hours`` apart.

    Only the first and last point of each hour are needed, so dense series are reduced before the shuffle. Each hour is
    then paired with the next in a window partitioned by block, where blocks overlap their successor by
    ``max_gap_hours``.
    """
    hour = col("hour")
    hourly_endpoints = (
        points.withColumn("micros", epoch_micros(col("ts")))
        .groupBy("series_id", floor_div(col("micros"), MICROS_PER_HOUR).alias("hour"))
        .agg(
            struct(
                F.min("micros").alias("at"), min_by("value", "micros").alias("value")
            ).alias("first"),
            struct(
                F.max("micros").alias("at"), max_by("value", "micros").alias("value")
            ).alias("last"),
        )
    )
    primary_block = floor_div(hour, _HOURS_PER_BLOCK)
    with_next = (
        hourly_endpoints.withColumn(
            "block",
            explode(
                sequence(
                    floor_div(hour - max_gap_hours, _HOURS_PER_BLOCK), primary_block
                )
            ),
        )
        .withColumn(
            "next",
            lead("first").over(
                Window.partitionBy("series_id", "block").orderBy("hour")
            ),
        )
        .filter(col("block") == primary_block)
    )

    first_point = col("first")
    last_point = col("last")
    next_point = col("next")
    gap = next_point.at - last_point.at
    last_fill_hour = when(
        gap <= max_gap_hours * MICROS_PER_HOUR,
        floor_div(next_point.at - 1, MICROS_PER_HOUR),
    )
    grid = with_next.withColumn(
        "grid_hour", explode(sequence(hour, last_fill_hour.otherwise(hour)))
    )
    grid_micros = col("grid_hour") * MICROS_PER_HOUR
    is_interpolated = col("grid_hour") > hour
    interpolated_value = last_point.value + (next_point.value - last_point.value) * (
        (grid_micros - last_point.at) / gap
    )
    return grid.filter(is_interpolated | (first_point.at == grid_micros)).select(
        "series_id",
        hour_start(col("grid_hour")).alias("hour_ts"),
        when(is_interpolated, interpolated_value)
        .otherwise(first_point.value)
        .alias("value"),
        is_interpolated.alias("interpolated"),
    )


def pivot_hourly_by_site(
    values: DataFrame, variables: DataFrame, columns: Mapping[str, str] = MAIN_VARIABLES
) -> DataFrame:
    """Average each main variable by ODM1 site and UTC hour, using the reading with the highest QC level per timestamp.

    No-data values are dropped after this deduplication, so a rejected reading does not fall back to its raw version.
    """
    readings = join_variables(
        filter_finite_readings(values), variables, *columns.values()
    )
    utc_readings = readings.withColumn(
        "utc", to_utc(col("local_date_time"), col("utc_offset"))
    ).dropna(subset="utc")
    highest_qc_value = max_by(
        nullif("data_value", "no_data_value"),
        struct("quality_control_level_id", "value_id"),
    )
    deduplicated = (
        utc_readings.groupBy(*SITE_KEY, "variable_name", "utc")
        .agg(highest_qc_value.alias("value"))
        .dropna(subset="value")
    )
    means = [
        avg(when(col("variable_name") == name, col("value"))).alias(column)
        for column, name in columns.items()
    ]
    return deduplicated.groupBy(
        *SITE_KEY, floor_to_hour(col("utc")).alias("hour_utc")
    ).agg(*means)
