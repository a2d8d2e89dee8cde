"""Synchronize the series listed in a catalog and write load reports."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stillwell.catalog.published import ALL_SOURCE_KINDS, build_combined_catalog
from stillwell.concurrency import side_by_side
from stillwell.points.store import PointStore
from stillwell.reports import Reports
from stillwell.schemas import CATALOG_SCHEMA, ODM1_IDS, conform_to_schema, select_fields
from stillwell.sources.tables import Sources
from stillwell.storage.scratch import materialize
from stillwell.sync.gauges import LatestFetches, feed_work_list
from stillwell.sync.intake import compute_watermarks
from stillwell.sync.load import LoadResult, load_afresh, load_new
from stillwell.sync.relational import odm1_intake, odm2_intake

_RELATIONAL_BATCH_BUILDERS = {"odm1": odm1_intake, "odm2": odm2_intake}

# The catalog columns that a sync needs to look up a series' readings and identify it in reports.
_SYNC_COLUMNS = (
    "source_data_service_id",
    "network",
    "site_code",
    "variable_code",
    "source_organization",
    "source_url",
    "result_uuid",
    "series_id",
    *ODM1_IDS,
)


def catalog_for_sync(sources: Sources, kinds: Sequence[str]) -> DataFrame:
    """Build a catalog with only the columns needed to sync, for runs that do not publish a catalog."""
    sync_schema = select_fields(CATALOG_SCHEMA, *_SYNC_COLUMNS)
    return materialize(
        conform_to_schema(build_combined_catalog(sources, kinds), sync_schema)
    )


def sync_catalog(
    catalog: DataFrame,
    sources: Sources,
    store: PointStore,
    reports: Reports,
    kinds: Sequence[str] = ALL_SOURCE_KINDS,
    lookback: timedelta = timedelta(0),
    full_refresh: bool = False,
    count_history: bool = True,
    future_after: datetime | None = None,
) -> LoadResult:
    """Load the catalog's series of the given source kinds in one write. All watermarks are computed before the write.

    Writes the reports ``series`` (see :class:`LoadResult`), ``failed_series``, ``rows_without_key`` and, for the feed,
    ``urls_without_points``.

    Args:
        catalog: Published or materialized catalog rows. Filter them to synchronize one network or organization.
        full_refresh: Discard the stored points and load every series' full history.
        lookback, count_history, future_after: See :func:`load_new`.
    """
    rows_without_key = catalog.filter(col("series_id").isNull()).select(*_SYNC_COLUMNS)
    report_tasks = [partial(reports.write, "rows_without_key", rows_without_key)]
    ingest_sources = [
        builder(catalog, sources)
        for kind, builder in _RELATIONAL_BATCH_BUILDERS.items()
        if kind in kinds
    ]
    if "feed" in kinds:
        fetches = LatestFetches.find(
            feed_work_list(catalog), sources["waterml_responses"]
        )
        watermarks = (
            None if full_refresh else compute_watermarks(store.ends(), lookback)
        )
        report_tasks.append(
            partial(
                reports.write, "urls_without_points", fetches.without_points(watermarks)
            )
        )
        ingest_sources.append(fetches.intake())

    if full_refresh:
        load_task = partial(load_afresh, store, ingest_sources, future_after)
    else:
        load_task = partial(
            load_new, store, ingest_sources, lookback, count_history, future_after
        )
    load_result, *_ = side_by_side(sources.spark, load_task, *report_tasks)
    return write_load_reports(load_result, reports)


def write_load_reports(load_result: LoadResult, reports: Reports) -> LoadResult:
    """Write the ``series`` and ``failed_series`` reports."""
    series = reports.write("series", load_result.series)
    reports.write("failed_series", series.filter("failed"))
    return LoadResult(series, load_result.changes)
