"""Entry points that run the models on a folder of exported tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stillwell.analytics.measurements import measured_points
from stillwell.analytics.reviews import paired_readings
from stillwell.models.daily_shapes import cluster_profiles, compute_daily_profiles
from stillwell.models.drift import propose_drift_corrections
from stillwell.models.forecasts import backtest_last_day
from stillwell.models.rating_curves import rating_curves
from stillwell.models.rejections import predict_rejection_scores
from stillwell.sources.tables import Sources


def fit_rating_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a stage-discharge power law for each stream site."""
    sources = Sources.from_folder(spark, folder)
    return rating_curves(sources["odm1_values"], sources["odm_variables"])


def learn_review_rejections(
    spark: SparkSession, folder: str, learn_before: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Predict the rejection probability of each newer raw reading, training on earlier reviews."""
    return predict_rejection_scores(
        paired_readings(Sources.from_folder(spark, folder)), learn_before
    )


def forecast_series(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last day of each stored series and return it alongside the actual values."""
    return backtest_last_day(
        measured_points(Sources.from_folder(spark, folder)["stored_points"])
    )


def cluster_daily_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Group the stored series into up to six clusters by daily profile."""
    return cluster_profiles(
        compute_daily_profiles(
            measured_points(Sources.from_folder(spark, folder)["stored_points"])
        )
    )


def detect_sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ODM1 reading with any drift or shift detected in its series, and the corrected value."""
    sources = Sources.from_folder(spark, folder)
    return propose_drift_corrections(
        sources["odm1_values"], sources["odm_variables"], sources["odm_sites"]
    )
