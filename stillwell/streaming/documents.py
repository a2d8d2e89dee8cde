"""Streaming ingestion of gauge documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct

from stillwell.documents.series import explode_document_points, parse_documents
from stillwell.operators.joins import join_lookup
from stillwell.points.store import POINT_KEY
from stillwell.schemas import DOUBLE, INT, LONG, POINTS_SCHEMA, TEXT, TIME, build_schema
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table
from stillwell.streaming.job import StreamJob

# Field order matters: the source fields precede the value so that the version from the later fetch compares greater.
_VERSION_SCHEMA = build_schema(
    response_id=LONG, position=INT, value=DOUBLE, utc_offset=DOUBLE
)
VERSIONED_POINTS_SCHEMA = build_schema(
    build_schema(series_id=TEXT, ts=TIME), _VERSION_SCHEMA
)
REJECTED_DOCUMENTS_SCHEMA = build_schema(response_id=LONG, url=TEXT, verdict=TEXT)


class DocumentSync(StreamJob):
    """Ingests the feed responses for a work list of ``series_id`` and ``url``. Later fetches update earlier values.

    Each point stores its source ``response_id``, so responses can arrive out of order.
    """

    def __init__(self, spark: SparkSession, location: str, work_list_df: DataFrame):
        super().__init__(spark, location)
        self._work_list = materialize(work_list_df)
        self.points = Table(
            spark,
            f"{location}/points",
            VERSIONED_POINTS_SCHEMA,
            month_of="ts",
            cluster_by=POINT_KEY,
        )
        self.rejected = Table(spark, f"{location}/rejected", REJECTED_DOCUMENTS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("request_type") == "feed")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        matched_df = join_lookup(
            batch_df, self._work_list.select("url"), ["url"], "left_semi"
        )
        documents_df = materialize(parse_documents(matched_df).drop("header"))
        if not self.rejected.has_reached(batch_id):
            self.rejected.append(
                documents_df.filter(col("verdict") != "ok"), position=batch_id
            )

        # Deduplicate repeated fetches before the join fans them out to every series that shares the URL.
        latest_by_url_df = _latest_versions(
            explode_document_points(documents_df, "url").filter(
                col("value").isNotNull()
            ),
            "url",
        )
        latest_by_series_df = _latest_versions(
            join_lookup(latest_by_url_df, self._work_list, ["url"]), "series_id"
        )
        self.points.upsert(
            materialize(latest_by_series_df), POINT_KEY, combine=greatest
        )

    def read(self) -> DataFrame:
        return self.points.read().select(POINTS_SCHEMA.names)


def _latest_versions(points_df: DataFrame, key_col: str) -> DataFrame:
    latest_version = F.max(struct(*_VERSION_SCHEMA.names)).alias("version")
    return (
        points_df.groupBy(key_col, "ts")
        .agg(latest_version)
        .select(key_col, "ts", "version.*")
    )
