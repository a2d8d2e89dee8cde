"""Sessionize logger readings into the periods in which each site was reporting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stillwell.functions.numbers import floor_div
from stillwell.functions.times import epoch_micros, to_utc
from stillwell.operators.joins import join_lookup
from stillwell.schemas import LONG, TIME, build_schema
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table
from stillwell.streaming.job import StreamJob

_SITE_KEY = "sampling_feature_id"

# One partial aggregate per session and result. These can be merged, whereas distinct counts of results cannot.
_PARTIAL_SESSIONS_SCHEMA = build_schema(
    sampling_feature_id=LONG,
    start_utc=TIME,
    result_id=LONG,
    end_utc=TIME,
    readings=LONG,
)


class ReportingSessions(StreamJob):
    """Maintains each site's sessions: runs of readings at most ``max_gap`` apart. Late readings can merge two sessions.

    Spark's ``session_window`` would require a watermark and would shuffle all readings of a site to one task. The table
    is clustered by site, and a batch rewrites only the files that contain its sites.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        results: DataFrame,
        max_gap: timedelta = timedelta(hours=3),
    ):
        super().__init__(spark, location)
        self._sites = results.select("result_id", _SITE_KEY)
        self._max_gap = max_gap
        self.shares = Table(
            spark,
            f"{location}/shares",
            _PARTIAL_SESSIONS_SCHEMA,
            cluster_by=(_SITE_KEY, "start_utc"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        utc_ts = to_utc(col("value_date_time"), col("value_date_time_utc_offset"))
        return stream.select("result_id", utc_ts.alias("start_utc")).dropna()

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if self.shares.has_reached(batch_id):
            return
        readings = batch.withColumns(
            {"end_utc": col("start_utc"), "readings": lit(1), "cell": self._cell()}
        )
        bucket_totals = readings.groupBy("result_id", "cell").agg(
            F.min("start_utc").alias("start_utc"), *_session_aggregates()
        )
        new_periods = materialize(
            join_lookup(bucket_totals.drop("cell"), self._sites, ["result_id"])
        )
        affected_sites = materialize(new_periods.select(_SITE_KEY).distinct())

        def merge_new_periods(existing: DataFrame) -> DataFrame:
            merged = materialize(
                self._merge(
                    new_periods.unionByName(
                        join_lookup(existing, affected_sites, [_SITE_KEY], "left_semi")
                    )
                )
            )
            return merged.unionByName(
                join_lookup(existing, affected_sites, [_SITE_KEY], "left_anti")
            )

        self.shares.rewrite(affected_sites, merge_new_periods, position=batch_id)

    def read(self) -> DataFrame:
        return (
            self.shares.read()
            .groupBy(_SITE_KEY, "start_utc")
            .agg(*_session_aggregates(), count("*").alias("results"))
        )

    def _cell(self) -> Column:
        """Return the time bucket of width ``max_gap``. A site's periods that start in one bucket share a session."""
        return floor_div(
            epoch_micros(col("start_utc")), self._max_gap // timedelta(microseconds=1)
        )

    def _merge(self, periods: DataFrame) -> DataFrame:
        """Merge periods into per-result partial sessions. The window gets one row per bucket, even for a busy site."""
        periods = periods.withColumn("cell", self._cell())
        site_window = Window.partitionBy(_SITE_KEY).orderBy("cell")
        previous_max_end = F.max("end").over(
            site_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = (
            periods.groupBy(_SITE_KEY, "cell")
            .agg(F.min("start_utc").alias("start"), F.max("end_utc").alias("end"))
            .withColumn(
                "opens",
                previous_max_end.isNull()
                | (col("start") > previous_max_end + lit(self._max_gap)),
            )
            .select(
                _SITE_KEY,
                "cell",
                F.max(when(col("opens"), col("start")))
                .over(site_window)
                .alias("start_utc"),
            )
        )
        sessionized = periods.drop("start_utc").join(sessions, [_SITE_KEY, "cell"])
        return sessionized.groupBy(_SITE_KEY, "start_utc", "result_id").agg(
            *_session_aggregates()
        )


def _session_aggregates() -> list[Column]:
    return [F.max("end_utc").alias("end_utc"), F.sum("readings").alias("readings")]
