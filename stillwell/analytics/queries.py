"""Analytics queries over a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from stillwell.analytics import (
    clipping,
    correlations,
    deliveries,
    estimates,
    faults,
    hourly,
    plots,
    reviews,
    summaries,
)
from stillwell.analytics.gauge_checks import asof_join_gauge_readings
from stillwell.analytics.measurements import measured_points
from stillwell.catalog.feed import feed_catalog
from stillwell.catalog.published import RELATIONAL_SOURCE_KINDS, build_combined_catalog
from stillwell.sources.tables import Sources


def daily_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate every stored series to daily values."""
    return summaries.aggregate_daily_values(_load_measured_points(spark, folder))


def series_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the summary statistics displayed for each series, including exact percentiles."""
    return summaries.summarize_series(_load_measured_points(spark, folder))


def monthly_box_plots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics per series and month."""
    return plots.compute_box_plots(_load_measured_points(spark, folder))


def series_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each series."""
    return plots.compute_histograms(_load_measured_points(spark, folder))


def thin_series_for_plots(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each series to at most 200 points, preserving peaks and troughs."""
    return plots.downsample_m4(_load_measured_points(spark, folder))


def clipped_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the plausible value range of each series by sigma clipping."""
    return clipping.compute_sigma_clipped_ranges(_load_measured_points(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages in each series, relative to its median sampling interval."""
    return faults.find_gaps(_load_measured_points(spark, folder))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs in which a sensor repeatedly reported the same value."""
    return faults.find_stuck_runs(_load_measured_points(spark, folder))


def spike_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Find points that deviate sharply from their neighbors."""
    return faults.find_spikes(_load_measured_points(spark, folder))


def resample_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each series to whole hours, interpolating across short gaps only."""
    return hourly.resample(_load_measured_points(spark, folder))


def site_hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the main variables into one row per ODM1 site and UTC hour."""
    sources = Sources.from_folder(spark, folder)
    return hourly.pivot_hourly_by_site(sources["odm1_values"], sources["odm_variables"])


def logger_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of expected readings that each logger series delivered."""
    return deliveries.completeness(Sources.from_folder(spark, folder))


def overwritten_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find local timestamps at which ODM1 readings overwrite each other, and classify the cause."""
    return deliveries.find_overwritten_readings(
        Sources.from_folder(spark, folder)["odm1_values"]
    )


def review_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw readings of each sensor that were rejected or corrected in review."""
    return reviews.summarize_review_outcomes(
        reviews.paired_readings(Sources.from_folder(spark, folder))
    )


def site_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between the stored series of each ODM1 site."""
    return correlations.compute_site_correlations(
        _load_measured_points(spark, folder),
        Sources.from_folder(spark, folder)["odm1_series"],
    )


def align_with_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sensor point to the latest reading of the nearest active gauge that measures the same variable."""
    sources = Sources.from_folder(spark, folder)
    gauges = feed_catalog(sources).filter("is_active = 1")
    return asof_join_gauge_readings(
        sources["stored_points"],
        build_combined_catalog(sources, RELATIONAL_SOURCE_KINDS),
        gauges,
    )


def approx_variable_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the percentiles of each variable across all ODM1 networks."""
    sources = Sources.from_folder(spark, folder)
    return estimates.variable_percentiles(
        sources["odm1_values"], sources["odm_variables"]
    )


def approx_reporting_series(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of ODM1 series reporting each day and over a trailing 30-day window."""
    return estimates.count_reporting_series(
        Sources.from_folder(spark, folder)["odm1_values"]
    )


def _load_measured_points(spark: SparkSession, folder: str) -> DataFrame:
    return measured_points(Sources.from_folder(spark, folder)["stored_points"])
