"""Aggregate and downsample series of any length for plotting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from stillwell.analytics.measurements import SERIES_KEY, TOLERANCE
from stillwell.functions.times import epoch_micros
from stillwell.operators.joins import join_lookup
from stillwell.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_box_plots(points: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per series and calendar month.

    An outlier lies more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.
    """
    group_key = ["series_id", "month_start"]
    values = points.select(
        "series_id",
        trunc(col("ts").cast("date"), "month").alias("month_start"),
        "value",
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_outlier = (
        greatest(q1 - value, value - q3) > iqr_multiplier * (q3 - q1) + TOLERANCE
    )
    with_quartiles = join_lookup(
        values, exact_quantiles(values, group_key, "value", QUARTILES), group_key
    )
    return with_quartiles.groupBy(group_key).agg(
        count("*").alias("points"),
        *[first(name).alias(name) for name in QUARTILES],
        F.min(when(~is_outlier, value)).alias("whisker_low"),
        F.max(when(~is_outlier, value)).alias("whisker_high"),
        count_if(is_outlier).alias("outliers"),
    )


def compute_histograms(points: DataFrame, bins: int = 20) -> DataFrame:
    """Count each series' values in equal-width bins over its own range. A value on an edge goes to the upper bin."""
    ranges = points.groupBy(SERIES_KEY).agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    low, span = col("low"), col("span")
    bin_index = least(
        floor(bins * (col("value") - low) / span + TOLERANCE), lit(bins - 1)
    )
    bin_counts = (
        join_lookup(points.select("series_id", "value"), ranges, SERIES_KEY)
        .groupBy(
            "series_id",
            "low",
            "span",
            when(span > 0, bin_index).otherwise(0).cast("int").alias("bin"),
        )
        .count()
        .groupBy("series_id", "low", "span")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    return bin_counts.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        "series_id",
        "bin",
        (low + col("bin") * span / bins).alias("bin_start"),
        coalesce(try_element_at("counts", "bin"), lit(0)).alias("points"),
    )


def downsample_m4(points: DataFrame, buckets: int = 50) -> DataFrame:
    """Keep the first, last, minimum and maximum point of each series in each of ``buckets`` equal time intervals.

    On a line chart ``buckets`` pixels wide, the result renders the same as the full series.
    """
    with_micros = points.withColumn("micros", epoch_micros(col("ts")))
    start_micros = epoch_micros(F.min("ts"))
    end_micros = epoch_micros(F.max("ts"))
    time_ranges = points.groupBy(SERIES_KEY).agg(
        start_micros.alias("first"), (end_micros - start_micros + 1).alias("length")
    )
    # Use decimals because the product can overflow 64 bits when a logger's clock is off by millennia.
    scaled_offset = (col("micros") - col("first")).cast("decimal(18,0)") * buckets
    bucket = call_function(
        "div", scaled_offset, col("length").cast("decimal(18,0)")
    ).cast("int")

    point = struct("ts", "value")
    m4_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct("value", "ts")),
        min_by(point, struct(-col("value"), "ts")),
    )
    return (
        join_lookup(with_micros, time_ranges, SERIES_KEY)
        .groupBy("series_id", bucket.alias("bucket"))
        .agg(array_distinct(m4_points).alias("kept"))
        .select("series_id", inline("kept"), "bucket")
    )
