"""Lossless CSV I/O that preserves whitespace, quotes, line breaks, microseconds, and null versus empty string."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so keep them small.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, location: str, *partition_by: str) -> None:
    """Write ``df`` to a new directory. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(location)


def read_csv(
    spark: SparkSession, location: str, schema: StructType, line_end: str | None = None
) -> DataFrame:
    """Read CSV files whose header matches the columns of ``schema`` in order.

    Args:
        line_end: Record separator. Auto-detected by default, which also normalizes line breaks inside values.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        recursiveFileLookup=True,
    )
    # Spark reads an empty field as ``nullValue``. Use a sentinel that matches no data so "" stays an empty string.
    return reader.csv(location, nullValue=uuid.uuid4().hex, lineSep=line_end)
