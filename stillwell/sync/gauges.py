"""Ingest readings from the external gauge feed and other WaterML documents."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    trunc,
    when,
)

from stillwell.documents.series import (
    explode_document_points,
    parse_documents,
    filter_complete_headers,
)
from stillwell.functions.keys import wof_key
from stillwell.functions.numbers import parse_number
from stillwell.functions.text import fill_template
from stillwell.functions.times import parse_leading_date
from stillwell.functions.urls import get_query_param, replace_query_param
from stillwell.operators.joins import join_lookup
from stillwell.storage.scratch import materialize
from stillwell.sync.intake import IngestSource, arrival, with_watermarks

FEED_ORGANIZATION = "USGS"


def feed_urls(catalog: DataFrame, organization: str = FEED_ORGANIZATION) -> DataFrame:
    """Return ``series_id`` and ``url`` for the organization's rows, including inactive ones. Either may be null."""
    organization_rows = catalog.filter(col("source_organization") == organization)
    return organization_rows.select("series_id", trim("source_url").alias("url"))


def feed_work_list(
    catalog: DataFrame, organization: str = FEED_ORGANIZATION
) -> DataFrame:
    """Return the distinct, non-null :func:`feed_urls` of the catalog rows that come from the gauge list."""
    return (
        feed_urls(catalog.filter(col("series_id").startswith("usgs_")), organization)
        .dropna()
        .distinct()
    )


def build_document_batch(
    work_list: DataFrame, documents: DataFrame, by_url: bool = False
) -> IngestSource:
    """Build an ingest source from parsed documents and a work list of ``response_id`` and ``series_id``.

    A point requires a numeric value but no UTC offset, since daily values and well readings have none. For duplicate
    timestamps, the later response takes precedence or, with ``by_url``, the greater URL regardless of response order.
    """
    precedence = {"name": col("url")} if by_url else {"number": col("response_id")}
    readings = explode_document_points(documents, "url").withColumns(
        {
            "reject_reason": when(col("value").isNull(), "value"),
            "arrival": arrival(**precedence, position=col("position")),
        }
    )
    return IngestSource.of_rows(
        work_list.select("response_id", "series_id"), readings, ("response_id",)
    )


def header_keys(documents: DataFrame) -> DataFrame:
    """Return ``response_id`` and the header-derived series key of each valid values document with a complete header."""
    headers = filter_complete_headers(documents).select("response_id", "header.*")
    return headers.select("response_id", wof_key().alias("series_id"))


def build_header_keyed_batch(responses: DataFrame) -> IngestSource:
    """Build an ingest source from values responses, deriving each series key from the document header."""
    documents = materialize(
        filter_complete_headers(parse_documents(responses, ("values",)))
    )
    return build_document_batch(header_keys(documents), documents)


@dataclass(frozen=True)
class LatestFetches:
    """A feed work list with each entry's latest ``response_id``, successful or not, and the parsed documents."""

    entries: DataFrame
    documents: DataFrame

    @classmethod
    def find(cls, work_list: DataFrame, responses: DataFrame) -> LatestFetches:
        """Select the latest fetch per URL using only IDs and URLs, so no other response bodies are parsed."""
        fetches = responses.filter(col("request_type") == "feed")
        latest_ids = fetches.groupBy("url").agg(
            F.max("response_id").alias("response_id")
        )
        entries = materialize(join_lookup(work_list, latest_ids, ["url"], "left"))
        latest_responses = fetches.join(
            entries.select("response_id"), "response_id", "left_semi"
        )
        return cls(
            entries,
            materialize(
                parse_documents(latest_responses).select(
                    "response_id", "url", "verdict", "points"
                )
            ),
        )

    def intake(self) -> IngestSource:
        return build_document_batch(self.entries, self.documents)

    def without_points(self, watermarks: DataFrame | None) -> DataFrame:
        """Return the entries that have no points to load, with the reason."""
        numeric_points = F.filter(
            "points", lambda point: parse_number(point.value_text).isNotNull()
        )
        document_summaries = self.documents.select(
            "response_id", "verdict", array_max(numeric_points.ts).alias("newest")
        )
        entry_statuses = with_watermarks(
            self.entries.join(document_summaries, "response_id", "left"), watermarks
        )
        reason = when(col("verdict") == "ok", "nothing_new").otherwise(col("verdict"))
        return entry_statuses.filter(
            col("newest").isNull() | (col("newest") < col("mark"))
        ).select(
            "series_id",
            "url",
            "response_id",
            coalesce(reason, lit("not_fetched")).alias("reason"),
        )


def collect_fetch_errors(work_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Collect each series' fetch error messages in arrival order, and flag whether its latest fetch succeeded."""
    is_failed = _has_failed()
    message = _failure_message()
    errors_by_url = (
        responses.filter(col("request_type") == "feed")
        .groupBy("url")
        .agg(
            collect_list(
                when(is_failed, struct("response_id", message.alias("message")))
            ).alias("failed_fetches"),
            F.max(when(is_failed, col("fetched_at"))).alias("last_failed_at"),
            max_by(~is_failed, "response_id").alias("recovered"),
            F.max("response_id").alias("last_id"),
        )
    )
    failures = flatten(collect_list("failed_fetches"))
    return (
        join_lookup(work_list, errors_by_url, ["url"])
        .groupBy("series_id")
        .agg(
            F.sum(size("failed_fetches")).alias("failures"),
            array_join(sort_array(failures).message, " | ").alias("messages"),
            F.max("last_failed_at").alias("last_failed_at"),
            max_by("recovered", "last_id").alias("recovered"),
        )
        .filter(col("failures") > 0)
    )


def count_fetch_errors(work_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Count failed fetches per series and message, with first and last failure times. Row size stays bounded."""
    time_range_aggs = F.min("first_failed_at").alias("first_failed_at"), F.max(
        "last_failed_at"
    ).alias("last_failed_at")
    errors_by_url = (
        responses.filter((col("request_type") == "feed") & _has_failed())
        .withColumns(
            {"first_failed_at": col("fetched_at"), "last_failed_at": col("fetched_at")}
        )
        .groupBy("url", _failure_message().alias("message"))
        .agg(count("*").alias("failures"), *time_range_aggs)
    )
    errors_by_series = join_lookup(work_list, errors_by_url, ["url"]).groupBy(
        "series_id", "message"
    )
    return errors_by_series.agg(F.sum("failures").alias("failures"), *time_range_aggs)


def monthly_requests(
    work_list: DataFrame, series_ends: DataFrame, last_day: date
) -> DataFrame:
    """Build requests for each series' missing data through ``last_day``, split at month boundaries.

    A stored series starts on the date of its ``end_ts``, and any other on its URL's ``startDT``. Small requests also
    keep each document small enough to parse in one piece.
    """
    first_day = coalesce(col("end_ts").cast("date"), col("listed_start"))
    pending_series = (
        work_list.withColumn(
            "listed_start", parse_leading_date(get_query_param(col("url"), "startDT"))
        )
        .filter(col("listed_start").isNotNull())
        .join(series_ends, "series_id", "left")
        .filter(first_day <= last_day)
    )
    months = sequence(
        trunc(first_day, "month"), lit(last_day), expr("INTERVAL 1 MONTH")
    )
    date_ranges = pending_series.withColumn("month", explode(months)).select(
        "series_id",
        "url",
        greatest("month", first_day).alias("start_date"),
        least(F.last_day("month"), lit(last_day)).alias("end_date"),
    )
    url_with_start = replace_query_param(
        col("url"), "startDT", col("start_date").cast("string")
    )
    return date_ranges.withColumn(
        "fetch_url",
        fill_template("{url}&endDT={end}", url=url_with_start, end=col("end_date")),
    )


def _has_failed() -> Column:
    return ~col("status").eqNullSafe(200)


def _failure_message() -> Column:
    return coalesce(
        "error", fill_template("HTTP {status}", status=col("status")), lit("no answer")
    )
