"""Tests that watermarks are pushed down to sources, so the data read or transferred scales with the new readings."""

import math
import random
from datetime import datetime, timedelta

import pytest
from stillwell.sources import recent_files
from stillwell.sources.footers import max_timestamp_per_file
from stillwell.sources.resume import IncrementalRequest
from stillwell.sources.tables import Sources
from tests.support.awkward import write_table
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.frames import make_df, get_physical_plan, count_scanned_rows

START = datetime(2024, 1, 1)
WATERMARK_SCHEMA = "result_id long, mark timestamp_ntz"

# Database servers have REPLACE built in.
CREATE_REPLACE_FUNCTION_SQL = (
    "CREATE FUNCTION REPLACE(a VARCHAR(999), b VARCHAR(9), c VARCHAR(9)) RETURNS VARCHAR(999) LANGUAGE JAVA "
    "PARAMETER STYLE JAVA DETERMINISTIC NO SQL EXTERNAL NAME 'org.apache.commons.lang3.StringUtils.replace'"
)


def day(day_offset):
    return START + timedelta(days=day_offset)


def is_eligible_for_load(row, watermarks):
    _, result_id, _, ts, *_ = row
    return result_id in watermarks and (
        watermarks[result_id] is None
        or (ts is not None and ts >= watermarks[result_id])
    )


@pytest.fixture
def exports(tmp_path):
    """Write 40 daily export files and return their rows. Series 25 stops after the third day; 26 starts on the last."""
    rows = []
    for day_index in range(40):
        active_ids = [
            *range(25),
            *[25] * (day_index < 3),
            *[26] * (day_index == 39),
            *range(27, 50),
        ]
        daily_rows = [
            (len(rows), result_id, "1", day(day_index + hour / 24), 0)
            for hour in range(24)
            for result_id in active_ids
        ]
        write_table(
            tmp_path / "odm2_values.parquet" / f"day {day_index}.parquet",
            "odm2_values",
            daily_rows,
        )
        rows += daily_rows
    return rows


def test_reads_only_new_exports_and_exports_of_stale_series(spark, tmp_path, exports):
    watermarks = dict.fromkeys(range(50), day(38.5)) | {25: day(2.5), 26: None}
    request = IncrementalRequest(
        make_df(spark, list(watermarks.items()), WATERMARK_SCHEMA), count_history=False
    )
    readings_df = Sources.from_folder(spark, str(tmp_path)).readings(
        "odm2_values", request
    )
    assert_same_rows(
        readings_df.drop("export_no"),
        [row for row in exports if is_eligible_for_load(row, watermarks)],
    )
    assert "GreaterThanOrEqual(value_date_time,2024-02-08T12:00)" in get_physical_plan(
        readings_df
    )
    assert count_scanned_rows(readings_df) <= 4 * 24 * 50 < len(exports) / 9


def test_cohorts_over_in_list_limit_do_not_drop_readings(
    spark, tmp_path, exports, monkeypatch
):
    monkeypatch.setattr(recent_files, "LISTED_KEYS", 2)
    watermarks = {
        result_id: day(result_id - 5) if result_id % 7 else None
        for result_id in range(50)
    }
    request = IncrementalRequest(
        make_df(spark, list(watermarks.items()), WATERMARK_SCHEMA), count_history=False
    )
    readings_df = (
        Sources.from_folder(spark, str(tmp_path))
        .readings("odm2_values", request)
        .drop("export_no")
    )
    assert_same_rows(
        *[
            [row for row in rows if is_eligible_for_load(row, watermarks)]
            for rows in (to_tuples(readings_df), exports)
        ]
    )


def test_max_timestamp_is_none_without_footer_statistics(spark, tmp_path):
    write_table(
        tmp_path / "timed.parquet",
        "odm2_values",
        [(1, 1, "1", day(1)), (2, 1, "1", None)],
    )
    write_table(tmp_path / "untimed.parquet", "odm2_values", [(1, 1, "1", None)])
    files = [
        (tmp_path / f"{name}.parquet").as_uri()
        for name in ("timed", "untimed", "absent")
    ] + ["elsewhere://a/b"]
    assert max_timestamp_per_file(spark, files, "value_date_time") == dict.fromkeys(
        files
    ) | {files[0]: day(1)}
