"""Parse time-series responses from the networks' own services (``values``) and the gauge ``feed``.

Only the first series in a document and its first values block are read. The values in that block that have a
``dateTime`` are the document's points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    inline,
    lag,
    lit,
    max_by,
    octet_length,
    posexplode_outer,
    right,
    size,
    struct,
    transform,
    when,
)

from stillwell.documents.xml import (
    PLAIN_ELEMENT,
    attribute,
    element,
    first,
    text,
    text_element,
    with_parsed_root,
)
from stillwell.functions.numbers import parse_number
from stillwell.functions.text import first_matching_label, null_if_empty
from stillwell.functions.times import parse_offset, parse_wall_clock
from stillwell.operators.slices import slice_window, with_overlapping_slices
from stillwell.storage.scratch import materialize

SERIES_REQUEST_TYPES = ("values", "feed")

# Documents with any other verdict are rejected.
VALID_VERDICTS = ("ok", "no_points")

_TIME_SERIES_SCHEMA = element(
    sourceInfo=element(siteCode=text_element("siteID")),
    variable=element(
        variableCode=text_element("variableID"), noDataValue=PLAIN_ELEMENT
    ),
    values=element(
        value=text_element("dateTime", "timeOffset"),
        method=element("methodID", methodCode=PLAIN_ELEMENT),
        source=element("sourceID", sourceCode=PLAIN_ELEMENT),
        qualityControlLevel=element(
            "qualityControlLevelID", qualityControlLevelCode=PLAIN_ELEMENT
        ),
    ),
)


def parse_documents(
    responses: DataFrame, request_types: tuple[str, ...] = SERIES_REQUEST_TYPES
) -> DataFrame:
    """Parse and validate responses, returning one row each with ``size_bytes``, ``verdict``, ``header`` and ``points``.

    Validation is all-or-nothing: ``points`` is empty unless the verdict is ``ok``. A non-numeric point value, such as
    ``Ice``, does not invalidate the document.
    """
    documents = with_parsed_root(
        responses.filter(col("request_type").isin(*request_types)),
        timeSeries=_TIME_SERIES_SCHEMA,
    )
    series = first(col("root"), "timeSeries")
    values_block = first(series, "values")
    is_feed = col("request_type") == "feed"
    structure_error = first_matching_label(
        {
            "fetch_failed": ~col("status").eqNullSafe(200),
            "empty": null_if_empty(col("body")).isNull(),
            "malformed": col("root").isNull(),
            "no_series": series.isNull(),
            "no_sentinel": is_feed
            & (concat_ws("", first(series, "variable").noDataValue) == ""),
            "no_values": values_block.isNull(),
        }
    )
    timestamped_values = F.filter(
        values_block["value"], lambda value: value["_dateTime"].isNotNull()
    )
    content = struct(
        structure_error.alias("structure_fault"),
        _parse_header(series, values_block).alias("header"),
        coalesce(transform(timestamped_values, _parse_point), array()).alias("points"),
    )
    size_bytes = octet_length("body").cast("long").alias("size_bytes")
    # As in with_parsed_root, a generator ensures the points are converted once, however often they are referenced.
    parsed = documents.select(
        "response_id", "request_type", "url", size_bytes, inline(array(content))
    )

    point_error = first_matching_label(
        {
            "empty_value": exists("points", lambda point: point.value_text.isNull()),
            "bad_time": exists("points", lambda point: point.ts.isNull()),
            "no_offset": exists("points", lambda point: point.offset_text.isNull()),
            "no_points": size("points") == 0,
        }
    )
    validated = parsed.withColumn(
        "verdict", coalesce("structure_fault", point_error, lit("ok"))
    )
    points = when(col("verdict") == "ok", col("points")).otherwise(array())
    return validated.withColumn("points", points).drop("structure_fault")


def verdicts(documents: DataFrame) -> DataFrame:
    """Return the verdict and point count of each parsed document."""
    return documents.select(
        "response_id",
        "request_type",
        "verdict",
        size("points").cast("long").alias("points"),
    )


def explode_document_points(documents: DataFrame, *keep: str) -> DataFrame:
    """Explode parsed documents into one row per point, with raw and numeric values and the ``keep`` columns."""
    points = documents.select(
        "response_id", *keep, posexplode_outer("points").alias("index", "point")
    )
    return points.filter(col("index").isNotNull()).select(
        "response_id",
        *keep,
        (col("index") + 1).alias("position"),
        "point.*",
        parse_number(col("point.value_text")).alias("value"),
        parse_offset(col("point.offset_text")).alias("utc_offset"),
    )


def filter_complete_headers(documents: DataFrame) -> DataFrame:
    """Return the valid documents, with or without points, that have no null header fields."""
    header_fields = [
        col("header")[name] for name in documents.schema["header"].dataType.names
    ]
    return documents.filter(
        col("verdict").isin(*VALID_VERDICTS) & concat(*header_fields).isNotNull()
    )


def extract_series_headers(documents: DataFrame) -> DataFrame:
    """Return the header, point count and time range of each document that passes :func:`filter_complete_headers`."""
    return filter_complete_headers(documents).select(
        "response_id",
        "header.*",
        size("points").cast("long").alias("points"),
        array_min("points.ts").alias("first_ts"),
        array_max("points.ts").alias("last_ts"),
    )


def find_value_revisions(documents: DataFrame) -> DataFrame:
    """Find points whose numeric value changed since the previous fetch for the same URL and timestamp."""
    key_cols = ["url", "ts"]
    versions = materialize(
        explode_document_points(documents, "url")
        .filter(col("value").isNotNull())
        .groupBy(*key_cols, "response_id")
        .agg(max_by("value", "position").alias("new_value"))
    )
    fetch_window = slice_window(key_cols, "response_id")
    with_previous = with_overlapping_slices(
        versions, key_cols, "response_id", reach=1
    ).withColumns(
        {
            "previous_response_id": lag("response_id").over(fetch_window),
            "old_value": lag("new_value").over(fetch_window),
        }
    )
    revised = with_previous.filter(
        col("owned") & (col("new_value") != col("old_value"))
    )
    return revised.select(
        *key_cols, "response_id", "previous_response_id", "old_value", "new_value"
    )


def _parse_point(value: Column) -> Column:
    """Parse a ``value`` element. The feed appends any UTC offset to the timestamp; other services use an attribute."""
    offset_text = when(col("request_type") == "feed", right(value["_dateTime"], lit(6)))
    return struct(
        parse_wall_clock(value["_dateTime"]).alias("ts"),
        text(value).alias("value_text"),
        offset_text.otherwise(value["_timeOffset"]).alias("offset_text"),
    )


def _parse_header(series: Column, values_block: Column) -> Column:
    site = first(series, "sourceInfo", "siteCode")
    variable = first(series, "variable", "variableCode")
    fields = [
        text(site).alias("site_code"),
        attribute(site, "siteID").alias("site_id"),
        text(variable).alias("variable_code"),
        attribute(variable, "variableID").alias("variable_id"),
    ]
    for name, tag in (
        ("method", "method"),
        ("source", "source"),
        ("quality_control_level", "qualityControlLevel"),
    ):
        fields.append(
            null_if_empty(first(values_block, tag, f"{tag}Code")).alias(f"{name}_code")
        )
        fields.append(
            attribute(first(values_block, tag), f"{tag}ID").alias(f"{name}_id")
        )
    return struct(*fields)
