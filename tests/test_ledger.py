"""Tests that the export ledger gives the same counts as a full scan, while each export is read by only one sync."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from stillwell.sources.ledger import ExportLedger
from stillwell.sync.cleaning import coerce_odm2
from tests.support.awkward import INVALID_NUMBERS, EDGE_CASE_NUMBERS, write_table
from tests.support.compare import to_tuples
from tests.support.frames import make_df

SERIES_IDS = range(5)


def day(day_offset):
    return datetime(2024, 1, 1) + timedelta(days=day_offset)


class DailyExportHarness:
    """Manages a folder of daily export files, containing dirty and late-arriving readings, and its ledger."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "exports"
        self.days = {}
        self.folder.mkdir()
        self.ledger = ExportLedger(
            spark, str(folder / "ledger"), "odm2_values", str(self.folder)
        )

    def land(self, day_index, series=SERIES_IDS):
        rng = random.Random(day_index)
        raw_values = [*EDGE_CASE_NUMBERS * 5, *INVALID_NUMBERS]
        timestamps = [
            None,
            day(day_index - 3),
            *(day(day_index + hour / 24) for hour in range(24)),
        ]
        readings = [
            (series_id, rng.choice(raw_values), ts, rng.choice([-7, -6, 0, None]))
            for series_id in series
            for ts in timestamps
        ]
        self.days[day_index] = [
            (1_000 * day_index + i, *reading) for i, reading in enumerate(readings)
        ]
        write_table(
            self.folder / f"day {day_index}.parquet",
            "odm2_values",
            self.days[day_index],
        )

    def spoil(self, day_index):
        """Corrupt an export file without changing its size or modification time, so that rereading it fails."""
        path = self.folder / f"day {day_index}.parquet"
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    def assert_answers(self, watermarks):
        """Assert that the ledger returns pending readings in full and counts the rest by series and reject reason."""
        expected_pending = Counter()
        expected_counts = Counter()
        for value_id, series_id, raw_value, ts, offset in (
            row for rows in self.days.values() for row in rows
        ):
            if series_id in watermarks and ts and ts >= (watermarks[series_id] or ts):
                expected_pending[value_id, series_id, raw_value, ts, offset] += 1
            else:
                reject_checks = {
                    "time": ts is None,
                    "value": raw_value in INVALID_NUMBERS,
                    "offset": offset is None,
                }
                expected_counts[
                    series_id,
                    next(
                        (reason for reason, failed in reject_checks.items() if failed),
                        None,
                    ),
                ] += 1

        result_df = self.ledger.advance(
            make_df(
                self.spark,
                list(watermarks.items()),
                "result_id long, mark timestamp_ntz",
            )
        )
        assert (
            Counter(
                to_tuples(
                    result_df.filter("copies IS NULL").drop("export_no", "copies")
                )
            )
            == expected_pending
        )
        counts_df = (
            coerce_odm2(result_df.dropna(subset="copies"))
            .groupBy("result_id", "reject_reason")
            .sum("copies")
        )
        assert {
            (series_id, reason): count
            for series_id, reason, count in to_tuples(counts_df)
        } == expected_counts


@pytest.fixture
def exports(spark, tmp_path):
    return DailyExportHarness(spark, tmp_path)


def test_exports_are_read_once_and_ledger_stays_small(exports):
    for day_index in range(4):
        # Series 5 stops reporting after the first day, 6 starts on the last day, and 7 is never in the watermark table.
        exports.land(
            day_index,
            [*SERIES_IDS, *[5] * (day_index == 0), *[6] * (day_index == 3), 7, None],
        )
        exports.assert_answers(
            dict.fromkeys(SERIES_IDS, day(day_index - 1 / 24)) | {5: day(0.9), 6: None}
        )
        exports.spoil(day_index)
        assert exports.ledger.table.read().count() < 1.2 * len(exports.days[day_index])


def test_readings_stay_pending_until_stored(exports):
    for day_index in range(2):
        exports.land(day_index)
        exports.assert_answers(dict.fromkeys(SERIES_IDS))
        exports.spoil(day_index)


def test_aggregated_readings_are_restored_when_pending_again(
    spark_as_if_huge, tmp_path
):
    exports = DailyExportHarness(spark_as_if_huge, tmp_path)
    for day_index in range(3):
        exports.land(day_index)
    exports.assert_answers(dict.fromkeys(range(4), day(2.5)))
    exports.land(3)
    exports.assert_answers({0: day(3), 1: day(1), 2: None, 4: day(2)})


def test_modified_export_is_recounted(exports):
    watermarks = dict.fromkeys(SERIES_IDS, day(1.5))
    exports.assert_answers(watermarks)
    for day_index in range(2):
        exports.land(day_index)
    exports.assert_answers(watermarks)
    exports.land(0, series=[0, 1])
    exports.assert_answers(watermarks)
