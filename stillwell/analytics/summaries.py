"""Summary statistics of measured points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by, sqrt, try_divide, when

from stillwell.analytics.measurements import SERIES_KEY
from stillwell.operators.quantiles import exact_quantiles

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def aggregate_daily_values(points: DataFrame) -> DataFrame:
    """Compute the count, min, max, unweighted mean and last value of each series for each calendar day with points."""
    daily_groups = points.groupBy(
        "series_id", col("ts").cast("date").alias("local_date")
    )
    return daily_groups.agg(
        F.count("*").alias("points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        max_by("value", "ts").alias("last_value"),
    )


def summarize_series(points: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, sample standard deviation and exact ``PERCENTILES`` of each series.

    All statistics reuse the value frequencies computed for the percentiles, so the moments need no extra pass.
    """
    count = F.sum("copies")
    low = F.min("value")
    high = F.max("value")
    sum_squares = when(low == high, 0.0).otherwise(
        F.sum(col("copies") * F.pow(col("value") - col("mean"), 2))
    )
    aggregates = [
        count.alias("points"),
        low.alias("min_value"),
        high.alias("max_value"),
        F.max("mean").alias("mean_value"),
        sqrt(try_divide(sum_squares, count - 1)).alias("stddev_value"),
    ]
    return exact_quantiles(points, SERIES_KEY, "value", PERCENTILES, *aggregates)
