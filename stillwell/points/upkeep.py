"""Store maintenance: find orphaned series and plan key migrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def find_orphaned_series(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the stored series that have no catalog row, active or inactive."""
    catalog_ids = catalog.select("series_id").distinct()
    return (
        points.select("series_id")
        .distinct()
        .join(catalog_ids, "series_id", "left_anti")
    )


def plan_key_migrations(key_pairs: DataFrame) -> DataFrame:
    """Derive the safe ``old_id`` to ``new_id`` migrations from pairs of ``raw_id`` and ``series_id``.

    An old key is skipped if it maps to multiple series or is the current key of any series.
    """
    current_keys = key_pairs.select(col("series_id").alias("old_id")).distinct()
    return (
        key_pairs.dropna(subset=["raw_id", "series_id"])
        .groupBy(col("raw_id").alias("old_id"))
        .agg(F.min("series_id").alias("new_id"), F.max("series_id").alias("other_id"))
        .filter(col("new_id") == col("other_id"))
        .join(current_keys, "old_id", "left_anti")
        .select("old_id", "new_id")
    )
