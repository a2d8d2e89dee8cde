"""Incremental read requests, which let a source skip readings that are already stored."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stillwell.schemas import ODM1_SERIES_KEY


@dataclass(frozen=True)
class ReadingColumns:
    """The columns of a readings table that identify a series and determine whether a reading is valid."""

    key: tuple[str, ...]
    time: str
    offset: str
    value: str = "data_value"
    row_id: str = "value_id"


READING_TABLES = {
    "odm1_values": ReadingColumns(ODM1_SERIES_KEY, "local_date_time", "utc_offset"),
    "odm2_values": ReadingColumns(
        ("result_id",), "value_date_time", "value_date_time_utc_offset"
    ),
}


@dataclass(frozen=True)
class IncrementalRequest:
    """A request for the eligible readings of some series: those at or after the watermark, or all if it is null.

    A source may return extra rows, but must not omit any requested ones.

    Attributes:
        marks: One row per series, with the source's key columns and a nullable watermark in ``mark``.
        count_history: Whether the remaining readings of these series must also be counted. A source may roll up
            readings with the same validity into one row, with the reading count in ``copies``.
    """

    marks: DataFrame
    count_history: bool
