"""Backfill a store from saved documents that each contain the full history of a series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, max_by, row_number, struct

from stillwell.documents.histories import read_histories
from stillwell.documents.series import VALID_VERDICTS
from stillwell.points.store import POINT_KEY, PointStore, group_by_point
from stillwell.reports import Reports
from stillwell.schemas import POINTS_SCHEMA, TEXT, empty_dataframe, build_schema
from stillwell.storage.csv import read_csv
from stillwell.storage.scratch import materialize

FILE_LIST_SCHEMA = build_schema(file=TEXT, series_id=TEXT)


def load_histories(
    spark: SparkSession,
    folder: str,
    manifest_path: str,
    store_path: str,
    reports: Reports,
) -> DataFrame:
    """Upsert the numeric points from the listed documents in ``folder`` into a store and return the store's contents.

    An error anywhere in a document rejects the whole document. Points are deduplicated by series and timestamp,
    keeping the last occurrence within a document and, across files, the one whose file name sorts last.

    Writes the reports ``rejected_files`` (with series and verdict), ``unlisted_files`` and ``failed_series``. A listed
    file that is missing gets the verdict ``empty``.

    Args:
        manifest_path: A Parquet table, or a ``.csv`` with a header, that maps each ``file`` name to its ``series_id``.
    """
    is_csv = manifest_path.endswith(".csv")
    entries = (
        read_csv(spark, manifest_path, FILE_LIST_SCHEMA)
        if is_csv
        else spark.read.schema(FILE_LIST_SCHEMA).parquet(manifest_path)
    )
    manifest = materialize(entries.dropna().distinct())
    histories = read_histories(spark, folder)

    file_verdicts = manifest.join(histories.verdicts, "file", "left").fillna(
        "empty", ["verdict"]
    )
    reports.write(
        "rejected_files", file_verdicts.filter(~col("verdict").isin(*VALID_VERDICTS))
    )
    reports.write(
        "unlisted_files", histories.verdicts.join(manifest, "file", "left_anti")
    )

    ranked_files = manifest.withColumn(
        "file_no", row_number().over(Window.partitionBy("series_id").orderBy("file"))
    )
    points = histories.points_of(ranked_files, "series_id", "file_no").filter(
        col("value").isNotNull()
    )
    grouped_points = group_by_point(
        points.select(*POINTS_SCHEMA.names, "file_no", "place.*"),
        histories.count_points(),
    )
    last_reading = max_by(
        struct("value", "utc_offset"), struct("file_no", "position", "number")
    ).alias("last")
    deduplicated = grouped_points.agg(last_reading).select(*POINT_KEY, "last.*")
    store = PointStore(spark, store_path)
    if store.points.versions.current().paths:
        merge_result = store.merge(deduplicated)
    else:
        merge_result = store.merge(
            empty_dataframe(spark, POINTS_SCHEMA), known_new=materialize(deduplicated)
        )
    reports.write("failed_series", merge_result.failed)
    return store.read()
