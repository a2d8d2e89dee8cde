"""Audits of the series metadata in the source databases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from stillwell.catalog.links import EXAMPLE_LINK_TEMPLATES, LinkTemplates
from stillwell.catalog.odm1 import join_odm1_metadata
from stillwell.catalog.odm2 import join_odm2_metadata
from stillwell.functions.keys import encode_key, wof_key, raw_wof_key
from stillwell.functions.text import first_matching_label
from stillwell.operators.joins import join_lookup
from stillwell.schemas import ODM1_SERIES_KEY, ODM2_SOURCE
from stillwell.sources.lookups import Lookups
from stillwell.sources.tables import Sources


def build_odm1_keys(
    sources: Sources, links: LinkTemplates = EXAMPLE_LINK_TEMPLATES
) -> DataFrame:
    """Build the store key and URL of every listed ODM1 series.

    ``raw_id`` is the legacy key used by older loaders. It is not encoded and uses the QC level code instead of its id.
    """
    lookups = Lookups(sources, col("series.source_name"))
    series = lookups.attach(
        sources["odm1_series"].alias("series"), "qc_level", "quality_control_level_id"
    )
    keys = series.select(
        "series.source_name",
        "series_no",
        raw_wof_key(quality_control_level_id=col("qc_level.code")).alias("raw_id"),
        wof_key().alias("series_id"),
    )
    return keys.withColumn("store_url", links.store_url(col("series_id")))


def find_key_collisions(series: DataFrame) -> DataFrame:
    """Find listed ODM1 series that share their store key with a different series.

    ``cause`` is ``same_text`` if the raw keys are equal, for example across two databases, and ``encoding`` if they
    collide only after encoding.
    """
    keyed_series = (
        series.select("series_no", *ODM1_SERIES_KEY, raw_wof_key().alias("text"))
        .filter(col("text").isNotNull())
        .withColumn("series_id", encode_key(col("text")))
    )
    key_stats = keyed_series.groupBy("series_id").agg(
        count_distinct(struct(*ODM1_SERIES_KEY)).alias("series_sharing"),
        when(F.min("text") == F.max("text"), "same_text")
        .otherwise("encoding")
        .alias("cause"),
    )
    collisions = join_lookup(
        keyed_series, key_stats.filter(col("series_sharing") > 1), ["series_id"]
    )
    return collisions.select(
        "source_name", "series_no", "series_id", "series_sharing", "cause"
    )


def find_excluded_series(sources: Sources) -> DataFrame:
    """Return every ODM1 series and ODM2 result excluded from the catalog, with the first requirement it fails."""
    odm1 = join_odm1_metadata(sources).incomplete(
        lit("odm1").alias("data_model"),
        "series.source_name",
        col("series.series_no").alias("record_no"),
    )
    odm2 = join_odm2_metadata(sources).incomplete(
        lit("odm2").alias("data_model"),
        lit(ODM2_SOURCE).alias("source_name"),
        col("result.result_id").alias("record_no"),
    )
    return odm1.unionByName(odm2)


def compare_recorded_to_actual(series: DataFrame, values: DataFrame) -> DataFrame:
    """Reconcile the count and time range in each ODM1 series' latest metadata record against its actual readings."""
    recorded_stats = struct(
        col("value_count").alias("recorded_count"),
        col("begin_date_time").alias("recorded_begin"),
        col("end_date_time").alias("recorded_end"),
    )
    key = list(ODM1_SERIES_KEY)
    recorded = (
        series.dropna(subset=key)
        .groupBy(key)
        .agg(max_by(recorded_stats, "series_no").alias("listing"))
    )
    actual = values.groupBy(key).agg(
        count_distinct("value_id").alias("actual_count"),
        F.min("local_date_time").alias("actual_begin"),
        F.max("local_date_time").alias("actual_end"),
    )
    is_consistent = (
        col("listing.recorded_count").eqNullSafe(col("actual_count"))
        & col("listing.recorded_begin").eqNullSafe(col("actual_begin"))
        & col("listing.recorded_end").eqNullSafe(col("actual_end"))
    )
    finding = first_matching_label(
        {
            "unlisted": col("listing").isNull(),
            "no_values": col("actual_count").isNull(),
            "ok": is_consistent,
        },
        "stale",
    )
    return recorded.join(actual, key, "full").select(
        *key,
        "listing.*",
        coalesce("actual_count", lit(0)).alias("actual_count"),
        "actual_begin",
        "actual_end",
        finding.alias("finding"),
    )
