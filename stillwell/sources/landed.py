"""Read documents that another process has saved to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, regexp_extract

from stillwell.schemas import RESPONSES_SCHEMA, conform_to_schema


def read_landed_documents(
    spark: SparkSession, folder: str, request_type: str = "values"
) -> DataFrame:
    """Read each UTF-8 ``<response_id>.xml`` file in ``folder`` as a successful response. Other files are ignored."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xml").load(folder)
    )
    landed_at = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    responses = files.select(
        regexp_extract("path", r"/(-?\d+)\.xml\z", 1)
        .try_cast("long")
        .alias("response_id"),
        landed_at.alias("fetched_at"),
        lit(request_type).alias("request_type"),
        col("path").alias("url"),
        lit(200).alias("status"),
        col("content").cast("string").alias("body"),
    )
    return conform_to_schema(
        responses.filter(col("response_id").isNotNull()), RESPONSES_SCHEMA
    )
