"""Detect and correct sensor drift and level shifts.

Weather affects every sensor in a region, while a fault affects only one. Each series is therefore aggregated to daily
medians, the signal it shares with nearby sites and its own seasonal trend are removed, and the residuals are searched
for a change point where a persistent step (``shift``) or a linear ramp (``drift``) begins. A false correction is worse
than a missed one, so a step must be abrupt, and a ramp counts only in a series that otherwise correlates with its
neighbors. All intermediate results have one row per series and day, so window partition sizes are bounded by the
number of days regardless of the sampling rate.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    nanvl,
    nullif,
    percentile_approx,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from stillwell.analytics.measurements import (
    TOLERANCE,
    filter_finite_readings,
    join_variables,
)
from stillwell.models.neighborhoods import Neighborhoods
from stillwell.operators.joins import join_lookup
from stillwell.schemas import ODM1_SERIES_KEY
from stillwell.storage.scratch import materialize

_SERIES_KEY = list(ODM1_SERIES_KEY)

# A fault also appears, attenuated, in the healthy sensors that are compared with it, so a sensor is flagged only if
# its error exceeds its neighbors' mean error by this factor.
ECHO_FACTOR = 1.5

# Minimum correlation of daily changes for a series to count as tracking its neighbors.
MIN_CORRELATION = 0.5

# A step is abrupt if at least half of it occurs in one day and that day's change is this many times the typical one.
ABRUPT_FACTOR = 4.0


def propose_drift_corrections(
    values: DataFrame,
    variables: DataFrame,
    sites: DataFrame,
    radius_m: float = 25_000.0,
    min_days: int = 5,
    min_score: float = 6.0,
) -> DataFrame:
    """Return the latest valid reading per ODM1 series and timestamp, with a proposed ``corrected_value``.

    Every reading of a faulty series carries the ``finding``, the ``onset`` date and a ``score`` in standard errors.
    For other series these are null and the ``correction`` is 0.

    Args:
        radius_m: Radius in meters of the :class:`Neighborhoods` that each site is compared with.
        min_days: Minimum number of days with readings on each side of an onset.
    """
    valid = join_variables(filter_finite_readings(values), variables)
    readings = materialize(
        valid.groupBy(*_SERIES_KEY, "variable_name", "local_date_time", "utc_offset")
        .agg(
            max_by(nullif("data_value", "no_data_value"), "value_id").alias(
                "data_value"
            )
        )
        .filter(col("data_value").isNotNull())
    )
    dated = readings.withColumn("day", unix_date(col("local_date_time").cast("date")))
    neighbors = Neighborhoods(sites, radius_m)
    daily = neighbors.with_mean_of_others(
        _daily_medians(dated), "change", ["variable_name", "day"]
    )
    fits = neighbors.with_mean_of_others(
        _fit_best_faults(_compute_residuals(daily), min_days),
        "error",
        ["variable_name"],
    )
    exceeds_regional_error = col("error") > ECHO_FACTOR * coalesce(
        "regional_error", lit(0.0)
    )
    faults = fits.filter((col("score") >= min_score) & exceeds_regional_error).drop(
        "variable_name"
    )

    days_since_onset = col("day") - col("onset_day")
    error = col("size") * when(col("finding") == "drift", days_since_onset).otherwise(1)
    correction = when(days_since_onset >= 0, -error).otherwise(0.0)
    return join_lookup(dated, faults, _SERIES_KEY, "left").select(
        *readings.columns,
        "finding",
        date_from_unix_date("onset_day").alias("onset"),
        "score",
        correction.alias("correction"),
        (col("data_value") + correction).alias("corrected_value"),
    )


def _daily_window() -> WindowSpec:
    return Window.partitionBy(_SERIES_KEY).orderBy("day")


def _daily_medians(readings: DataFrame) -> DataFrame:
    """Compute each day's median, which is robust to spikes, and its day-over-day ``change``."""
    median = percentile_approx("data_value", 0.5, accuracy=200)
    daily = readings.groupBy(*_SERIES_KEY, "variable_name", "day").agg(
        median.alias("level")
    )
    is_consecutive = lag("day").over(_daily_window()) == col("day") - 1
    return daily.withColumn(
        "change",
        when(is_consecutive, col("level") - lag("level").over(_daily_window())),
    )


def _compute_residuals(daily: DataFrame) -> DataFrame:
    """Compute the ``residual`` after removing the regional signal and a linear ``slope`` over the centered ``time``."""
    by_series = Window.partitionBy(_SERIES_KEY)
    regr_cols = "change", "regional_change"
    beta = try_divide(
        regr_sxy(*regr_cols).over(by_series), regr_sxx(*regr_cols).over(by_series)
    )
    r_squared = beta * try_divide(
        regr_sxy(*regr_cols).over(by_series), regr_syy(*regr_cols).over(by_series)
    )
    has_coverage = count("regional_change").over(by_series) * 2 > count("*").over(
        by_series
    )
    is_correlated = (
        has_coverage & (beta > 0) & (r_squared >= MIN_CORRELATION**2)
    ).eqNullSafe(True)
    regional = coalesce(
        when(is_correlated, beta * F.sum("regional_change").over(_daily_window())),
        lit(0.0),
    )
    residuals = daily.select(
        *_SERIES_KEY,
        "variable_name",
        "day",
        (col("day") - avg("day").over(by_series)).alias("time"),
        (col("level") - regional).alias("residual"),
        is_correlated.alias("follows_neighbors"),
    )
    trend = avg("residual").over(by_series) + col("slope") * col("time")
    with_slope = residuals.withColumn(
        "slope", regr_slope("residual", "time").over(by_series)
    )
    return with_slope.withColumn("residual", col("residual") - trend)


def _fit_best_faults(residuals: DataFrame, min_days: int) -> DataFrame:
    """Find the fault type and onset that best explain each series' residuals, by least squares.

    Variation that the seasonal trend also explains is not attributed to a fault: a shift is fitted jointly with the
    trend, and a drift, which replaces the trend, must fit better than it. Reverse cumulative sums give the fit for
    every candidate onset in one pass.
    """
    by_series = Window.partitionBy(_SERIES_KEY)
    latest_first = Window.partitionBy(_SERIES_KEY).orderBy(desc("day"))
    time = col("time")
    residual = col("residual")
    step = col("step")
    terms = {
        "n": lit(1.0),
        "t": time,
        "tt": time * time,
        "r": residual,
        "tr": time * residual,
    }
    sums = (
        residuals.withColumns(
            {name: F.sum(term).over(latest_first) for name, term in terms.items()}
        )
        .withColumns(
            {
                "days": count("*").over(by_series),
                "time_squares": F.sum(time * time).over(by_series),
            }
        )
        .withColumn("step", residual - lead(residual).over(latest_first))
        .withColumns(
            {
                "wobble": step * step,
                "other_wobble": F.sum(step * step).over(by_series) - step * step,
            }
        )
    )
    n, t, tt, r, tr = (col(name) for name in terms)

    def fit_fault(
        fault_type: str, sxy: Column, sxx: Column, baseline_ss: Column | int = 0
    ) -> Column:
        """Fit a fault from its regressor's cross product with the level (``sxy``) and sum of squares (``sxx``).

        The explained sum of squares is reported net of ``baseline_ss``, that of the competing model.
        """
        coefficient = try_divide(sxy, sxx)
        return struct(
            (coefficient * sxy - baseline_ss).alias("explained"),
            lit(fault_type).alias("finding"),
            col("day").alias("onset_day"),
            coefficient.alias("size"),
        )

    num_days = col("days")
    slope = col("slope")
    time_ss = col("time_squares")
    shift = fit_fault("shift", r, n - n * n / num_days - try_divide(t * t, time_ss))
    is_outlier_step = col("wobble") * (num_days - 2) >= ABRUPT_FACTOR**2 * col(
        "other_wobble"
    )
    shift = when(is_outlier_step & (try_divide(step, shift["size"]) >= 0.5), shift)

    ramp_ss = tt - 2 * time * t + n * time * time - F.pow(t - n * time, 2) / num_days
    drift = fit_fault(
        "drift",
        tr - time * r + slope * (tt - time * t),
        ramp_ss,
        baseline_ss=slope * slope * time_ss,
    )
    drift = when(col("follows_neighbors") & (drift["explained"] > 0), drift)
    has_min_days = (n >= min_days) & (col("days") - n >= min_days)
    best = sums.groupBy(*_SERIES_KEY, "variable_name", "days").agg(
        F.max(when(has_min_days, greatest(shift, drift))).alias("fault"),
        F.sum(residual * residual).alias("variation"),
        F.sum("wobble").alias("wobble"),
        F.max("wobble").alias("greatest_wobble"),
    )
    error = sqrt(col("fault.explained") / col("days"))
    return best.select(
        *_SERIES_KEY,
        "variable_name",
        "fault.*",
        error.alias("error"),
        _t_statistic().alias("score"),
    )


def _t_statistic() -> Column:
    """Compute the fault's t statistic, using an effective sample size to account for day-to-day autocorrelation."""
    explained_ss = col("fault.explained")
    residual_ss = greatest(
        col("variation") - explained_ss, col("variation") * TOLERANCE, lit(TOLERANCE**2)
    )
    durbin_watson = least(
        (col("wobble") - col("greatest_wobble")) / residual_ss, lit(2.0)
    )
    effective_days = greatest(
        (col("days") - 4) * durbin_watson / (4 - durbin_watson), lit(1.0)
    )
    return nanvl(sqrt(explained_ss / residual_ss * effective_days), lit(None))
