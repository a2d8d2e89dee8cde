"""Pairwise correlations between series at the same site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, stddev_pop, try_divide, when

from stillwell.analytics.measurements import SERIES_KEY, SITE_KEY
from stillwell.functions.keys import wof_key
from stillwell.operators.joins import join_lookup


def compute_site_correlations(
    points: DataFrame, odm1_series: DataFrame, min_matches: int = 30
) -> DataFrame:
    """Compute the Pearson correlation of each series pair at an ODM1 site sharing at least ``min_matches`` timestamps.

    Points are self-joined on site and exact timestamp, which limits skew by spreading a large site over one join key
    per timestamp. Series with no shared timestamps are never paired, and matches are partially aggregated in the join
    task instead of being shuffled.
    """
    site_series = (
        odm1_series.select(*SITE_KEY, wof_key().alias("series_id")).dropna().distinct()
    )
    site_points = join_lookup(points, site_series, SERIES_KEY).select(
        *SITE_KEY, "ts", "series_id", "value"
    )
    matches = site_points.toDF(*SITE_KEY, "ts", "series_a", "a").join(
        site_points.toDF(*SITE_KEY, "ts", "series_b", "b"), [*SITE_KEY, "ts"]
    )

    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    site_correlations = (
        matches.filter(col("series_a") < col("series_b"))
        .groupBy(*SITE_KEY, "series_a", "series_b")
        .agg(count("*").alias("matches"), when(both_vary, pearson).alias("correlation"))
        .filter(col("matches") >= min_matches)
    )
    # Deduplicate, because key collisions can map the same pair of stored series to several sites.
    return site_correlations.drop(*SITE_KEY).dropDuplicates(["series_a", "series_b"])
