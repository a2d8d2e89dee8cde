"""Convert source rows to typed readings: ``ts``, ``value``, ``utc_offset`` and ``reject_reason`` (null if valid).

Sentinel values such as -9999 are treated as ordinary numbers here. They are stored as is and masked on read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stillwell.functions.numbers import is_number, parse_number
from stillwell.functions.text import first_matching_label
from stillwell.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from stillwell.storage.table import Table

CLEAN_READINGS_SCHEMA = build_schema(
    value_id=LONG, result_id=LONG, ts=TIME, value=DOUBLE, utc_offset=DOUBLE
)
REJECTED_READINGS_SCHEMA = build_schema(
    CLEAN_READINGS_SCHEMA, reject_reason=TEXT, data_value=TEXT
)


def is_clean() -> Column:
    """True for a typed reading that passed validation."""
    return col("reject_reason").isNull()


def coerce_odm1(values: DataFrame) -> DataFrame:
    """Convert ODM1 rows to typed readings."""
    typed = values.withColumnsRenamed({"local_date_time": "ts", "data_value": "value"})
    return typed.withColumn("reject_reason", _reject_reason())


def coerce_odm2(values: DataFrame) -> DataFrame:
    """Convert uploaded ODM2 rows to typed readings, preserving the raw text in ``data_value``."""
    typed = values.withColumns(
        {
            "ts": col("value_date_time"),
            "value": parse_number(col("data_value")),
            "utc_offset": col("value_date_time_utc_offset").cast("double"),
        }
    )
    return typed.withColumn("reject_reason", _reject_reason())


def route_uploads(values: DataFrame, clean_table: Table, rejected_table: Table) -> None:
    """Append each uploaded row to the ``CLEAN_READINGS_SCHEMA`` table or the ``REJECTED_READINGS_SCHEMA`` table."""
    readings = coerce_odm2(values)
    clean_table.append(readings.filter(is_clean()))
    rejected_table.append(readings.filter(~is_clean()))


def _reject_reason() -> Column:
    return first_matching_label(
        {
            "time": col("ts").isNull(),
            "value": ~is_number(col("value")),
            "offset": ~is_number(col("utc_offset")),
        }
    )
