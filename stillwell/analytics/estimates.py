"""Single-pass approximate statistics over all ODM1 readings, using fixed-size mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from stillwell.analytics.measurements import join_variables
from stillwell.functions.numbers import is_finite
from stillwell.schemas import ODM1_IDS

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# The theta sketch is exact up to 2**14 distinct series. Beyond that, its standard error is 0.8 percent.
SKETCH_BITS = 14


def variable_percentiles(
    values: DataFrame,
    variables: DataFrame,
    percents: Sequence[int] = PERCENTS,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles per variable name. Each is an observed value with a rank error of at most ``rank_error``."""
    value = col("data_value")
    readings = join_variables(
        values.select("source_name", "variable_id", value), variables
    )
    estimates = percentile_approx(
        value, [percent / 100 for percent in percents], int(1 / rank_error)
    )
    return (
        readings.filter(is_finite(value) & ~value.eqNullSafe(col("no_data_value")))
        .groupBy("variable_name")
        .agg(
            count("*").alias("readings"),
            map_from_arrays(lit(list(percents)), estimates).alias("estimates"),
        )
        .select(
            "variable_name",
            "readings",
            explode("estimates").alias("percent", "estimate"),
        )
        .select("variable_name", "percent", "readings", "estimate")
    )


def count_reporting_series(values: DataFrame, days: int = 30) -> DataFrame:
    """Estimate the distinct series reporting per database, for each day and for a trailing window of ``days`` days."""
    daily_sketches = (
        values.filter(col("local_date_time").isNotNull())
        .groupBy("source_name", col("local_date_time").cast("date").alias("day"))
        .agg(
            count("*").alias("readings"),
            theta_sketch_agg(xxhash64(*ODM1_IDS), SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = col("age") == 0

    def estimate_distinct_series(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_BITS))

    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("source_name", date_add("day", "age").alias("local_date"))
        .agg(
            F.max(when(is_same_day, col("readings"))).alias("readings"),
            estimate_distinct_series(when(is_same_day, col("sketch"))).alias(
                "series_day"
            ),
            estimate_distinct_series(col("sketch")).alias(f"series_{days}_days"),
        )
        .filter(col("readings").isNotNull())
    )
