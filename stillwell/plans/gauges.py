"""Incrementally load gauge series without fetching their full history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from stillwell.documents.series import VALID_VERDICTS
from stillwell.operators.joins import join_lookup
from stillwell.points.store import PointStore
from stillwell.reports import Reports
from stillwell.sources.web import Transport, fetch_into
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table
from stillwell.sync.catalogued import write_load_reports
from stillwell.sync.gauges import (
    LatestFetches,
    build_document_batch,
    feed_work_list,
    monthly_requests,
)
from stillwell.sync.intake import IngestSource, compute_watermarks
from stillwell.sync.load import LoadResult, load_new


def fetch_and_load(
    catalog: DataFrame,
    store: PointStore,
    responses: Table,
    reports: Reports,
    transport: Transport,
    last_day: date,
    connections: int = 8,
) -> LoadResult:
    """Fetch the months missing from the store up to ``last_day``, persist the responses and load them.

    A month whose response is missing or rejected for any reason is a gap, and its series is loaded only up to the
    first day of that month. This keeps the watermark from advancing past the gap, so the next run retries it. Other
    series are unaffected. In addition to the standard sync reports, ``waiting_series`` lists each gap with its verdict.
    """
    planned_requests = monthly_requests(feed_work_list(catalog), store.ends(), last_day)
    requests = materialize(
        planned_requests.select(
            "series_id", "start_date", col("fetch_url").alias("url")
        ).distinct()
    )
    fetches = LatestFetches.find(
        requests, fetch_into(responses, requests, transport, connections=connections)
    )
    reports.write(
        "urls_without_points", fetches.without_points(compute_watermarks(store.ends()))
    )

    rejected = fetches.documents.filter(~col("verdict").isin(*VALID_VERDICTS)).select(
        "response_id", "verdict"
    )
    gaps = join_lookup(fetches.entries, rejected, ["response_id"])
    gaps = reports.write(
        "waiting_series",
        gaps.selectExpr("series_id", "start_date", "url AS fetch_url", "verdict"),
    )
    first_gaps = gaps.groupBy("series_id").agg(
        F.min("start_date").cast("timestamp_ntz").alias("hole")
    )

    readings = build_document_batch(
        fetches.entries, fetches.documents, by_url=True
    ).readings()
    reject_reason = coalesce(
        "reject_reason", when(col("ts") >= col("hole"), "after_hole")
    )
    readings = join_lookup(readings, first_gaps, ["series_id"], "left").withColumn(
        "reject_reason", reject_reason
    )
    source = IngestSource.of_rows(
        requests.select("series_id").distinct(), readings, ("series_id",)
    )
    return write_load_reports(load_new(store, [source]), reports)
