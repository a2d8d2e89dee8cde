"""Match sites across sources by geographic proximity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, trim

from stillwell.functions.geo import valid_position
from stillwell.functions.text import fill_template
from stillwell.operators.components import connected_components
from stillwell.operators.joins import join_lookup
from stillwell.operators.proximity import nearest_within, spanning_edges


def find_nearest_gauges(
    sites_df: DataFrame, feed_series_df: DataFrame, radius_m: float = 25_000.0
) -> DataFrame:
    """Return each sensor site with its nearest active external gauge, or nulls if none is within ``radius_m``."""
    position = valid_position().alias("position")
    site_positions_df = sites_df.select("source_name", "site_id", position)
    gauges_df = feed_series_df.filter(col("is_active") == 1).select(
        trim("site_code").alias("label"), position
    )
    nearest_df = nearest_within(
        site_positions_df.dropna(subset="position"), gauges_df.dropna(), radius_m
    )
    return join_lookup(site_positions_df, nearest_df, ["position"], "left").select(
        "source_name", "site_id", col("label").alias("gauge_code"), "distance_m"
    )


def group_colocated_sites(
    sites_df: DataFrame, feed_series_df: DataFrame, radius_m: float = 250.0
) -> DataFrame:
    """Group sites into connected components, linking sites that are at most ``radius_m`` apart.

    Each group is identified by its minimum site key.
    """
    position = valid_position().alias("position")
    odm_key = fill_template(
        "{database}:{site}", database=col("source_name"), site=col("site_id")
    )
    feed_key = fill_template("feed:{code}", code=trim("site_code"))
    site_positions_df = (
        sites_df.select(odm_key.alias("label"), position)
        .unionByName(feed_series_df.select(feed_key.alias("label"), position))
        .dropna()
    )
    members_df = (
        site_positions_df.select(col("label").alias("node"))
        .distinct()
        .join(
            connected_components(spanning_edges(site_positions_df, radius_m)),
            "node",
            "left",
        )
        .select(
            col("node").alias("site_key"), coalesce("root", "node").alias("group_key")
        )
    )
    group_sizes_df = members_df.groupBy("group_key").agg(count("*").alias("group_size"))
    return join_lookup(members_df, group_sizes_df, ["group_key"]).select(
        "site_key", "group_key", "group_size"
    )
