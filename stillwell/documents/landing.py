"""Ingest saved documents from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from stillwell.documents.series import parse_documents
from stillwell.sources.landed import read_landed_documents
from stillwell.storage.table import Table


class ResponseIdConflictError(ValueError):
    """A file name conflicts with the id of another response. No files from the folder were ingested."""


def ingest_documents(
    folder: str, responses: Table, request_type: str = "values"
) -> DataFrame:
    """Append the folder's raw documents to ``responses`` and return the size, verdict and point count of each.

    Files ingested by an earlier run are skipped.

    Raises:
        ResponseIdConflictError: Two documents would share an id, which could assign points to the wrong series.
    """
    start_version = responses.versions.current()
    existing = responses.read()
    new_responses = read_landed_documents(responses.spark, folder, request_type).join(
        existing.select("url"), "url", "left_anti"
    )
    new_ids = new_responses.select("response_id")
    id_counts = (
        new_ids.union(
            existing.select("response_id").join(new_ids, "response_id", "left_semi")
        )
        .groupBy("response_id")
        .count()
    )
    if duplicate_ids := [
        row.response_id for row in id_counts.filter(col("count") > 1).take(5)
    ]:
        raise ResponseIdConflictError(
            f"Other responses already have ids such as {sorted(duplicate_ids)}. Rename those files."
        )
    responses.append(new_responses)
    documents = parse_documents(responses.read_added_since(start_version))
    return documents.select(
        "response_id",
        "size_bytes",
        "verdict",
        size("points").cast("long").alias("points"),
    )
