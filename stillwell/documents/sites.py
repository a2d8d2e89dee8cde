"""Parse site-list and site-details responses. Failed or malformed responses produce no rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from stillwell.documents.xml import (
    PLAIN_ELEMENT,
    attribute,
    element,
    first,
    root_name,
    text,
    text_element,
    with_parsed_root,
)
from stillwell.functions.keys import wof_key
from stillwell.functions.text import first_matching_label, null_if_empty
from stillwell.operators.joins import union_all

_SITE_INFO_SCHEMA = element(siteName=PLAIN_ELEMENT, siteCode=text_element("siteID"))
_SERIES_SCHEMA = element(
    variable=element(
        variableCode=text_element("variableID"), variableName=PLAIN_ELEMENT
    ),
    method=element("methodID"),
    source=element("sourceID"),
    qualityControlLevel=element("qualityControlLevelID"),
)


def parse_site_codes(responses: DataFrame) -> DataFrame:
    """Return the code of every site in each site list, with its position in the document."""
    return _sites(responses, "sites").select("response_id", "position", "site_code")


def parse_site_ids(responses: DataFrame) -> DataFrame:
    """Return the raw id of every site in each site list, with the list's ``url``."""
    return _sites(responses, "sites").select("url", "site_id")


def build_site_directory(responses: DataFrame) -> DataFrame:
    """Count the occurrences of each complete (code, id, name) combination in site lists and site details."""
    key_cols = ["site_code", "site_id", "site_name"]
    complete_sites = _sites(responses, "sites", "site_info").dropna(subset=key_cols)
    return complete_sites.groupBy(key_cols).agg(
        count("*").alias("mentions"), F.max("response_id").alias("last_response_id")
    )


def parse_site_series(responses: DataFrame) -> DataFrame:
    """Return the series advertised for the first site in each site-details response. Missing fields are null."""
    documents = with_parsed_root(
        responses.filter((col("request_type") == "site_info") & (col("status") == 200)),
        site=element(
            siteInfo=_SITE_INFO_SCHEMA, seriesCatalog=element(series=_SERIES_SCHEMA)
        ),
    )
    site = first(col("root"), "site")
    catalogs = documents.select(
        "response_id",
        *_site_columns(site),
        first(site, "seriesCatalog").series.alias("all")
    )

    series = col("series")
    variable_code = first(series, "variable", "variableCode")
    return catalogs.select("*", posexplode("all").alias("index", "series")).select(
        "response_id",
        (col("index") + 1).alias("position"),
        "site_name",
        "site_code",
        attribute(variable_code, "variableID").alias("variable_id"),
        text(variable_code).alias("variable_code"),
        null_if_empty(first(series, "variable", "variableName")).alias("variable_name"),
        attribute(first(series, "method"), "methodID").alias("method_id"),
        attribute(first(series, "source"), "sourceID").alias("source_id"),
        attribute(first(series, "qualityControlLevel"), "qualityControlLevelID").alias(
            "quality_control_level_id"
        ),
    )


def compare_advertised_to_listed(advertised: DataFrame, listed: DataFrame) -> DataFrame:
    """Count each series key's occurrences in the services (:func:`parse_site_series`) and in the ODM1 databases."""
    series_key = wof_key().alias("series_id")
    occurrences = union_all(
        [
            advertised.select(series_key, "response_id"),
            listed.select(series_key, "series_no"),
        ]
    )
    service_count = count("response_id")
    database_count = count("series_no")
    return (
        occurrences.filter(col("series_id").isNotNull())
        .groupBy("series_id")
        .agg(
            first_matching_label(
                {
                    "service_only": database_count == 0,
                    "database_only": service_count == 0,
                },
                "both",
            ).alias("presence"),
            service_count.alias("service_listings"),
            database_count.alias("database_rows"),
            F.max("response_id").alias("last_response_id"),
        )
    )


def _sites(responses: DataFrame, *request_types: str) -> DataFrame:
    response_filter = col("request_type").isin(*request_types) & (col("status") == 200)
    documents = with_parsed_root(
        responses.filter(response_filter & (root_name(col("body")) == "sitesResponse")),
        site=element(siteInfo=_SITE_INFO_SCHEMA),
    )
    sites = documents.select(
        "response_id", "url", posexplode("root.site").alias("index", "site")
    )
    return sites.select(
        "response_id",
        "url",
        (col("index") + 1).alias("position"),
        *_site_columns(col("site"))
    )


def _site_columns(site: Column) -> list[Column]:
    code = first(site, "siteInfo", "siteCode")
    return [
        null_if_empty(first(site, "siteInfo", "siteName")).alias("site_name"),
        text(code).alias("site_code"),
        attribute(code, "siteID").alias("site_id"),
    ]
