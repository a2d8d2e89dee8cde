"""Compare raw ODM1 readings with their technician-reviewed versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when

from stillwell.analytics.measurements import SITE_KEY, filter_finite_readings
from stillwell.functions.numbers import NO_DATA
from stillwell.operators.joins import join_lookup
from stillwell.sources.lookups import applies_to
from stillwell.sources.tables import Sources

RAW_LEVEL = "L0"
REVIEWED_LEVEL = "L1"

# A reviewed series has its own method, so a sensor is identified by site and variable only.
SENSOR_KEY = [*SITE_KEY, "variable_id"]
TIME_KEY = ["local_date_time", "utc_offset"]


def paired_readings(sources: Sources) -> DataFrame:
    """Return the latest ``raw`` and latest ``reviewed`` value per sensor and timestamp. Either one may be null."""
    level_codes = {"raw": RAW_LEVEL, "reviewed": REVIEWED_LEVEL}
    qc_levels = (
        sources["odm_lookups"]
        .filter((col("kind") == "qc_level") & col("code").isin(*level_codes.values()))
        .select(
            col("entry_id").alias("quality_control_level_id"),
            "code",
            col("source_name").alias("scope"),
        )
    )
    readings = filter_finite_readings(sources["odm1_values"]).drop(
        "method_id", "source_id"
    )
    latest_values = [
        max_by("data_value", when(col("code") == code, col("value_id"))).alias(name)
        for name, code in level_codes.items()
    ]
    return (
        join_lookup(readings, qc_levels, ["quality_control_level_id"])
        .filter(applies_to(col("scope"), col("source_name")))
        .groupBy(*SENSOR_KEY, *TIME_KEY)
        .agg(*latest_values)
    )


def summarize_review_outcomes(pairs: DataFrame) -> DataFrame:
    """Count raw readings by review outcome for each sensor that has both raw and reviewed readings."""
    raw, reviewed = col("raw"), col("reviewed")
    is_rejected = (raw != reviewed) & (reviewed == NO_DATA)
    is_corrected = (raw != reviewed) & (reviewed != NO_DATA)
    outcomes = pairs.groupBy(SENSOR_KEY).agg(
        count_if(reviewed.isNull()).alias("unreviewed"),
        count_if(raw == reviewed).alias("unchanged"),
        count_if(is_rejected).alias("rejected"),
        count_if(is_corrected).alias("corrected"),
        F.max(when(is_corrected, F.abs(raw - reviewed))).alias("max_correction"),
        ((count(raw) > 0) & (count(reviewed) > 0)).alias("has_both"),
    )
    return outcomes.filter("has_both").drop("has_both")
