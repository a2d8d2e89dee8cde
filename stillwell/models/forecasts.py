"""Day-ahead forecasts from a series' recent level, its daily seasonality and its latest residual, which decays.

One model is fitted per series. Fitting needs only weighted sums, so even a long series is handled by an ordinary
aggregation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    expr,
    lit,
    max_by,
    pmod,
    sin,
    struct,
    when,
)

from stillwell.analytics.measurements import SERIES_KEY
from stillwell.functions.numbers import is_finite
from stillwell.functions.times import epoch_hour, hour_start
from stillwell.operators.joins import join_lookup
from stillwell.storage.scratch import materialize

HORIZON_HOURS = 24

# Age at which an hour's weight falls to 1/8 of the newest hour's. Each component changes on its own time scale.
RESIDUAL_MEMORY_HOURS = 6
LEVEL_MEMORY_HOURS = 96
SEASONAL_MEMORY_HOURS = 1_000

RESIDUAL_HALF_LIFE_HOURS = 24

# Shrinks the seasonal terms of a series always sampled at the same few hours, and keeps the system non-singular.
RIDGE_PENALTY = 0.05


def backtest_last_day(points: DataFrame, min_training_hours: int = 72) -> DataFrame:
    """Forecast the hourly means of each series' last day, training only on earlier hours.

    Each test hour has its ``actual`` mean, the ``forecast`` and the training mean as a ``baseline``.
    """
    hour = epoch_hour(col("ts")).alias("hour")
    hourly = materialize(
        points.groupBy("series_id", hour).agg(avg("value").alias("actual"))
    )
    origins = hourly.groupBy(SERIES_KEY).agg(
        (F.max("hour") - HORIZON_HOURS).alias("origin")
    )
    is_test = col("hour") > col("origin")
    models = _fit(join_lookup(hourly, origins, SERIES_KEY).filter(~is_test))
    test_df = join_lookup(
        hourly, models.filter(col("training_hours") >= min_training_hours), SERIES_KEY
    ).filter(is_test)

    sine, cosine = _time_of_day_features()
    decay = F.pow(0.5, (col("hour") - col("origin")) / RESIDUAL_HALF_LIFE_HOURS)
    seasonal = col("sine_weight") * sine + col("cosine_weight") * cosine
    forecast = col("level") + seasonal + col("departure") * decay
    return test_df.select(
        "series_id",
        hour_start(col("hour")).alias("hour_ts"),
        "actual",
        "baseline",
        when(is_finite(forecast), forecast)
        .otherwise(col("last_value"))
        .alias("forecast"),
    )


def _time_of_day_features() -> tuple[Column, Column]:
    angle = pmod("hour", lit(24)) * (2 * math.pi / 24)
    return sin(angle), cos(angle)


def _recency_weighted_mean(term: Column, memory_hours: int) -> Column:
    """Average with inverse-cube age weights, which unlike exponential weights do not vanish across a long outage."""
    age = 1 + (col("origin") - col("hour")) / memory_hours
    weight = 1 / (age * age * age)
    return F.sum(weight * term) / F.sum(weight)


def _fit(train_df: DataFrame) -> DataFrame:
    """Fit a weighted ridge regression on time of day, then take recent means of the deseasonalized values."""
    value, (sine, cosine) = col("actual"), _time_of_day_features()

    def covariance(a: Column, b: Column) -> Column:
        mean_ab, mean_a, mean_b = (
            _recency_weighted_mean(term, SEASONAL_MEMORY_HOURS)
            for term in (a * b, a, b)
        )
        return mean_ab - mean_a * mean_b

    def recent_means(memory_hours: int) -> Column:
        terms = {"value": value, "sine": sine, "cosine": cosine}
        return struct(
            *[
                _recency_weighted_mean(term, memory_hours).alias(name)
                for name, term in terms.items()
            ]
        )

    stats = train_df.groupBy("series_id", "origin").agg(
        count("*").alias("training_hours"),
        avg(value).alias("baseline"),
        max_by(value, "hour").alias("last_value"),
        (covariance(sine, sine) + RIDGE_PENALTY).alias("ss"),
        (covariance(cosine, cosine) + RIDGE_PENALTY).alias("cc"),
        covariance(sine, cosine).alias("sc"),
        covariance(sine, value).alias("sv"),
        covariance(cosine, value).alias("cv"),
        recent_means(LEVEL_MEMORY_HOURS).alias("recent"),
        recent_means(RESIDUAL_MEMORY_HOURS).alias("latest"),
    )
    weights = {
        "sine_weight": expr("(sv * cc - cv * sc) / (ss * cc - sc * sc)"),
        "cosine_weight": expr("(cv * ss - sv * sc) / (ss * cc - sc * sc)"),
    }
    level, latest = (_deseasonalize(col(name)) for name in ("recent", "latest"))
    model_cols = [
        "series_id",
        "origin",
        "training_hours",
        "baseline",
        "last_value",
        *weights,
    ]
    return stats.withColumns(weights).select(
        *model_cols, level.alias("level"), (latest - level).alias("departure")
    )


def _deseasonalize(means: Column) -> Column:
    return (
        means.value
        - col("sine_weight") * means.sine
        - col("cosine_weight") * means.cosine
    )
