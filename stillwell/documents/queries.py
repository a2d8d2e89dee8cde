"""Document extraction queries over a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from stillwell.documents import series, sites
from stillwell.sources.tables import Sources


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation verdict for every fetched time-series document."""
    return series.verdicts(series.parse_documents(_load_responses(spark, folder)))


def extract_site_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the site codes from each site list, with their positions in the document."""
    return sites.parse_site_codes(_load_responses(spark, folder))


def extract_site_info(spark: SparkSession, folder: str) -> DataFrame:
    """Build a directory of the sites that appear in site-list and site-details responses."""
    return sites.build_site_directory(_load_responses(spark, folder))


def extract_site_series(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the series advertised in each site-details response."""
    return sites.parse_site_series(_load_responses(spark, folder))


def extract_series(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the header, point count and time range of each valid values response with a complete header."""
    return series.extract_series_headers(
        series.parse_documents(_load_responses(spark, folder), ("values",))
    )


def extract_points(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all points from valid values responses."""
    return series.explode_document_points(
        series.parse_documents(_load_responses(spark, folder), ("values",))
    )


def extract_feed_points(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all points from valid gauge feed responses."""
    return series.explode_document_points(
        series.parse_documents(_load_responses(spark, folder), ("feed",))
    ).drop("offset_text")


def feed_value_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find gauge values that changed between fetches, which an incremental sync would never reload."""
    return series.find_value_revisions(
        series.parse_documents(_load_responses(spark, folder), ("feed",))
    )


def compare_service_series(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the series advertised by the web services with those listed in the ODM1 databases."""
    sources = Sources.from_folder(spark, folder)
    return sites.compare_advertised_to_listed(
        sites.parse_site_series(sources["waterml_responses"]), sources["odm1_series"]
    )


def _load_responses(spark: SparkSession, folder: str) -> DataFrame:
    return Sources.from_folder(spark, folder)["waterml_responses"]
