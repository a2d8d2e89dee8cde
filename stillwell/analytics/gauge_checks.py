"""Match sensors to external reference gauges and align their readings for comparison."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stillwell.analytics.measurements import measured_points
from stillwell.functions.geo import valid_position
from stillwell.functions.times import is_plausible_offset, to_utc
from stillwell.operators.as_of import join_as_of
from stillwell.operators.joins import join_lookup
from stillwell.operators.proximity import DISTANCE_DIGITS, nearest_within
from stillwell.storage.scratch import materialize


def match_sensors_to_gauges(
    sensors: DataFrame, gauges: DataFrame, radius_m: float
) -> DataFrame:
    """Map each sensor ``series_id`` to the ``gauge_series_id`` of the nearest gauge with the same variable and unit.

    Both inputs contain catalog rows, and any row of a series can produce the match. Ties are broken by the lowest key.
    """

    def extract_positions(catalog: DataFrame) -> DataFrame:
        variable_cols = ["variable_name", "variable_units_abbreviation"]
        position = (
            valid_position().withField("kind", struct(*variable_cols)).alias("position")
        )
        return materialize(
            catalog.dropna(subset=variable_cols)
            .select("series_id", position)
            .dropna()
            .distinct()
        )

    sensor_positions = extract_positions(sensors)
    nearest = nearest_within(
        sensor_positions,
        extract_positions(gauges).withColumnRenamed("series_id", "label"),
        radius_m,
    )
    nearest_gauge_id = F.min(struct(F.round("distance_m", DISTANCE_DIGITS), "label"))[
        "label"
    ].alias("gauge_series_id")
    return (
        join_lookup(sensor_positions, nearest, ["position"])
        .groupBy("series_id")
        .agg(nearest_gauge_id)
    )


def asof_join_gauge_readings(
    points: DataFrame,
    sensors: DataFrame,
    gauges: DataFrame,
    radius_m: float = 25_000.0,
    tolerance: timedelta = timedelta(hours=1),
) -> DataFrame:
    """As-of join each measured point of a matched sensor to its gauge's latest reading.

    Only gauges with measured points are matched. Timestamps are compared in UTC but returned as stored, and points
    without a plausible UTC offset are excluded. The added ``gauge_ts`` and ``gauge_value`` columns are null if there is
    no reading within ``tolerance``.
    """
    utc = to_utc(col("ts"), col("utc_offset")).alias("utc")
    utc_points = measured_points(
        points.filter(is_plausible_offset(col("utc_offset"))), utc
    )
    gauge_points = materialize(
        join_lookup(
            utc_points,
            gauges.select("series_id").distinct(),
            ["series_id"],
            "left_semi",
        )
    )
    reporting_gauges = gauges.join(
        gauge_points.select("series_id").distinct(), "series_id", "left_semi"
    )
    matches = materialize(match_sensors_to_gauges(sensors, reporting_gauges, radius_m))

    readings = gauge_points.withColumnRenamed("series_id", "gauge_series_id")
    readings = join_lookup(
        readings,
        matches.select("gauge_series_id").distinct(),
        ["gauge_series_id"],
        "left_semi",
    )
    aligned = join_as_of(
        join_lookup(utc_points, matches, ["series_id"]),
        readings,
        ["gauge_series_id"],
        "utc",
        tolerance,
    )
    gauge_cols = [col("match")[name].alias(f"gauge_{name}") for name in ("ts", "value")]
    return aligned.select("series_id", "ts", "value", "gauge_series_id", *gauge_cols)
