"""Ingest networks that are only available through their WaterML services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from stillwell.documents.series import parse_documents
from stillwell.documents.sites import parse_site_ids, parse_site_series
from stillwell.functions.text import fill_template, null_if_empty
from stillwell.operators.joins import join_lookup
from stillwell.points.store import POINT_KEY, PointStore
from stillwell.reports import Reports
from stillwell.sources.web import Transport, fetch_into
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table
from stillwell.sync.catalogued import write_load_reports
from stillwell.sync.cleaning import is_clean
from stillwell.sync.gauges import build_document_batch, header_keys
from stillwell.sync.load import load_all

# Endpoint URL templates. ``service`` is the base URL: the site list URL up to its last slash.
DETAILS_URL = "{service}/siteinfo?site={site}"
VALUES_URL = "{service}/datavalues?site={site}&variable={variable}&method={method}"


def harvest(
    site_lists: DataFrame,
    responses: Table,
    store: PointStore,
    reports: Reports,
    transport: Transport,
    connections: int = 8,
) -> DataFrame:
    """Fetch each listed site's details and values, and store the points under the keys from the document headers.

    Each URL is requested once, and URLs with a missing parameter are skipped. Points are upserted regardless of age.
    If two responses contain the same series and timestamp, the URL that sorts last takes precedence. In addition to
    the standard sync reports, ``sites_without_series`` lists the sites whose details contained no series.

    Args:
        site_lists: Fetched responses. Only those with request type ``sites`` are read.

    Returns:
        One row per values ``url`` with its ``verdict``, ``series_id`` and ``points_written`` (the number of timestamps
        for which it took precedence), plus the series' ``points_after``, ``end_ts`` and ``end_value`` in the store.
    """
    base_url = null_if_empty(regexp_extract("url", r"(?s)^(.*)/", 1))
    site_params = {"service": col("service"), "site": col("site_id")}
    sites = (
        parse_site_ids(site_lists)
        .select(base_url.alias("service"), "site_id")
        .dropna()
        .distinct()
    )
    sites = materialize(
        sites.withColumn("url", fill_template(DETAILS_URL, **site_params))
    )

    details = fetch_into(responses, sites, transport, "site_info", connections)
    site_responses = sites.join(details.select("url", "response_id", "status"), "url")
    site_series = materialize(
        parse_site_series(details)
        .select("response_id", "variable_id", "method_id")
        .distinct()
    )
    reports.write(
        "sites_without_series",
        site_responses.join(site_series, "response_id", "left_anti"),
    )

    values_url = fill_template(
        VALUES_URL, **site_params, variable=col("variable_id"), method=col("method_id")
    )
    value_requests = join_lookup(site_series, site_responses, ["response_id"]).select(
        values_url.alias("url")
    )
    documents = materialize(
        parse_documents(
            fetch_into(responses, value_requests, transport, "values", connections)
        )
    )
    batch = build_document_batch(header_keys(documents), documents, by_url=True)
    write_load_reports(load_all(store, [batch]), reports)

    url_per_point = (
        batch.readings()
        .filter(is_clean())
        .groupBy(*POINT_KEY)
        .agg(F.max("arrival.name").alias("url"))
    )
    url_results = (
        documents.select("response_id", "url", "verdict")
        .join(batch.work_list, "response_id", "left")
        .join(
            url_per_point.groupBy("url").agg(count("*").alias("points_written")),
            "url",
            "left",
        )
    )
    count_cols = ["points_written", "points_after"]
    summary = join_lookup(
        url_results,
        store.extents().withColumnRenamed("points", "points_after"),
        ["series_id"],
        "left",
    )
    return summary.select(
        "url", "verdict", "series_id", *count_cols, "end_ts", "end_value"
    ).fillna(0, count_cols)
