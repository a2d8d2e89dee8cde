"""Power-law rating curves that convert stream stage to discharge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    log,
    max_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from stillwell.analytics.measurements import (
    SITE_KEY,
    filter_finite_readings,
    join_variables,
)


def rating_curves(
    values: DataFrame, variables: DataFrame, min_pairs: int = 30
) -> DataFrame:
    """Fit ln(discharge) = ln(coefficient) + exponent * ln(stage) for each site by least squares.

    A pair is the stage and discharge with the highest quality control level at one timestamp, both positive. The fit
    uses aggregate functions, so a site's pairs are never collected into a single task.
    """
    readings = join_variables(
        filter_finite_readings(values), variables, "Stage", "Discharge"
    )
    pairs = (
        readings.groupBy(*SITE_KEY, "local_date_time", "utc_offset")
        .agg(
            _best_reviewed_value("Stage").alias("stage"),
            _best_reviewed_value("Discharge").alias("discharge"),
        )
        .filter((col("stage") > 0) & (col("discharge") > 0))
    )
    y, x = log("discharge"), log("stage")
    fits = pairs.groupBy(SITE_KEY).agg(
        count("*").alias("pairs"),
        exp(regr_intercept(y, x)).alias("coefficient"),
        regr_slope(y, x).alias("exponent"),
        regr_r2(y, x).alias("r_squared"),
        (
            (F.min("stage") < F.max("stage"))
            & (F.min("discharge") < F.max("discharge"))
        ).alias("both_vary"),
    )
    return fits.filter((col("pairs") >= min_pairs) & col("both_vary")).drop("both_vary")


def _best_reviewed_value(variable_name: str) -> Column:
    rank = struct("quality_control_level_id", "value_id")
    return max_by("data_value", when(col("variable_name") == variable_name, rank))
