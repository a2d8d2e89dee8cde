"""Ingest sources for readings from the ODM1 and ODM2 databases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from stillwell.catalog.odm1 import networks
from stillwell.functions.keys import uuid_key
from stillwell.operators.joins import null_safe_join_condition, join_lookup
from stillwell.schemas import (
    ODM1_SERIES_KEY,
    ODM2_RESULTS_SCHEMA,
    ODM2_VALUES_SCHEMA,
    select_fields,
)
from stillwell.sources.jdbc import Database
from stillwell.sources.resume import IncrementalRequest
from stillwell.sources.tables import Sources
from stillwell.sync.cleaning import coerce_odm1, coerce_odm2
from stillwell.sync.intake import IngestSource, arrival


def is_odm1_row() -> Column:
    """Return a predicate matching catalog rows that have a series key and come from an ODM1 database."""
    return col("site_id").isNotNull() & col("series_id").isNotNull()


def is_odm2_row() -> Column:
    """Return a predicate matching catalog rows that have a series key and come from the ODM2 database."""
    return col("series_id") == uuid_key(col("result_uuid"))


def build_odm1_work_list(
    catalog: DataFrame, sources: Sources, by_label: bool = False
) -> DataFrame:
    """Return the source database, five ODM1 IDs and series key of each ODM1 series in the catalog.

    By default, the database is resolved by a null-safe join on network label and service ID.

    Args:
        by_label: Join on the network label only. A row then matches every database with that label,
            and rows with a null label are dropped.
    """
    join_condition = (
        col("a.network") == col("b.network")
        if by_label
        else null_safe_join_condition(["network", "source_data_service_id"])
    )
    joined_df = (
        catalog.filter(is_odm1_row())
        .alias("a")
        .join(networks(sources).alias("b"), join_condition)
    )
    return joined_df.select(*ODM1_SERIES_KEY, "series_id").distinct()


def get_result_keys(results_df: DataFrame) -> DataFrame:
    """Return the ``result_id`` and series key of every ODM2 result, whether or not it is in the catalog."""
    return results_df.select(
        "result_id", uuid_key(col("result_uuid")).alias("series_id")
    )


def build_odm2_work_list(catalog: DataFrame, sources: Sources) -> DataFrame:
    """Return :func:`get_result_keys` for the results whose lowercased UUID is in the catalog."""
    catalog_uuids_df = catalog.filter(is_odm2_row()).select("result_uuid").distinct()
    results_df = sources["odm2_results"].withColumn("result_uuid", lower("result_uuid"))
    return get_result_keys(
        results_df.join(catalog_uuids_df, "result_uuid", "left_semi")
    )


def odm1_intake(
    catalog: DataFrame, sources: Sources, by_label: bool = False
) -> IngestSource:
    """Build the ingest source for readings of the catalog's ODM1 series."""

    def scan_readings(request: IncrementalRequest | None) -> DataFrame:
        readings_df = coerce_odm1(sources.readings("odm1_values", request))
        return readings_df.withColumn(
            "arrival", arrival(col("value_id"), col("source_name"))
        )

    return IngestSource(
        build_odm1_work_list(catalog, sources, by_label), scan_readings, ODM1_SERIES_KEY
    )


def odm2_intake(catalog: DataFrame, sources: Sources) -> IngestSource:
    """Build the ingest source for readings of the catalog's ODM2 series."""
    work_list = build_odm2_work_list(catalog, sources)
    return IngestSource(
        work_list,
        lambda request: _prepare_uploads(sources.readings("odm2_values", request)),
        ("result_id",),
    )


def build_relational_ingest_sources(
    catalog: DataFrame, sources: Sources
) -> list[IngestSource]:
    """Build the ingest sources for the catalog's ODM1 and ODM2 series."""
    return [odm1_intake(catalog, sources), odm2_intake(catalog, sources)]


def build_upload_ingest_source(
    work_list: DataFrame, values_df: DataFrame
) -> IngestSource:
    """Build an ingest source from an arbitrary batch of ODM2 rows, for the results in ``work_list``."""
    return IngestSource.of_rows(work_list, _prepare_uploads(values_df), ("result_id",))


def extract_odm2_readings(
    spark: SparkSession, database: Database, values_table: str, results_table: str
) -> DataFrame:
    """Extract the raw readings of all known results, with their result UUIDs, using partitioned JDBC reads."""
    reading_columns = ["data_value", "value_date_time", "value_date_time_utc_offset"]
    values_schema = select_fields(
        ODM2_VALUES_SCHEMA, "value_id", "result_id", *reading_columns
    )
    results_schema = select_fields(ODM2_RESULTS_SCHEMA, "result_id", "result_uuid")
    values_df = database.read(spark, values_table, values_schema, split_by="value_id")
    results_df = database.read(
        spark, results_table, results_schema, split_by="result_id"
    )
    matched_df = join_lookup(values_df, results_df, ["result_id"])
    return matched_df.select(
        "value_id", lower("result_uuid").alias("result_uuid"), *reading_columns
    )


def _prepare_uploads(values_df: DataFrame) -> DataFrame:
    return coerce_odm2(values_df).withColumn("arrival", arrival(col("value_id")))
