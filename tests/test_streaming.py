"""Tests that streaming jobs give the same result across multiple micro-batches and restarts as in a single batch."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stillwell.catalog.feed import feed_catalog
from stillwell.catalog.odm2 import odm2_catalog
from stillwell.plain_sql import load_query
from stillwell.points.store import PointStore
from stillwell.schemas import SOURCE_SCHEMAS
from stillwell.sources.tables import Sources
from stillwell.storage.scratch import materialize
from stillwell.streaming.delivered import DeliveredIds
from stillwell.streaming.documents import DocumentSync
from stillwell.streaming.exports import ExportSync, LateReadings, backfill
from stillwell.streaming.hourly import HourlyStatistics
from stillwell.streaming.job import read_stream
from stillwell.streaming.series_end import LatestReadingsJob
from stillwell.streaming.sessions import ReportingSessions
from stillwell.sync.gauges import feed_work_list
from stillwell.sync.relational import build_odm2_work_list
from tests.support import brute_force as slow
from tests.support.awkward import write_table
from tests.support.compare import assert_same_rows, run_sql, read_table_rows
from tests.support.frames import make_df, get_physical_plan
from tests.support.stops import stopping_before_publication

NOON = datetime(2024, 1, 1, 12)


class LandingZone:
    """A landing directory that receives the rows of one edge-case table, one file at a time."""

    def __init__(self, spark, source_folder, folder, table):
        self.rows = read_table_rows(source_folder, table)
        self._spark = spark
        self._folder = folder / "landing"
        self._table = table
        self._files = 0

    def deliver(self, rows):
        self._files += 1
        write_table(self._folder / f"{self._files}.parquet", self._table, rows)
        return read_stream(self._spark, str(self._folder), SOURCE_SCHEMAS[self._table])

    def run_with_a_stop(self, make_job, first_batch, second_batch, *failure_point):
        """Run two batches, failing and retrying the second. Each run uses a new job, so only on-disk state survives."""
        make_job().catch_up(self.deliver(first_batch))
        stream_df = self.deliver(second_batch)
        with pytest.raises(
            StreamingQueryException, match="Stopped"
        ), stopping_before_publication(*failure_point):
            make_job().catch_up(stream_df)
        return make_job().catch_up(stream_df)


@pytest.fixture
def landing_of(spark, awkward_folder, tmp_path):
    return lambda table: LandingZone(spark, awkward_folder, tmp_path, table)


@pytest.fixture(scope="module")
def sources(spark, awkward_folder):
    return Sources.from_folder(spark, awkward_folder)


@pytest.mark.parametrize(
    ("job", "stop", "sql"),
    [
        (ExportSync, ("points", 1), "store_after_exports"),
        (LateReadings, ("ends", 0), "late_readings"),
    ],
)
def test_export_jobs_recover_from_failure_and_skip_redelivered_exports(
    spark, awkward_folder, sources, landing_of, tmp_path, caplog, job, stop, sql
):
    landing = landing_of("odm2_values")
    work_list = materialize(build_odm2_work_list(odm2_catalog(sources), sources))
    first_export = [row for row in landing.rows if row["export_no"] == 1]
    later_exports = [row for row in landing.rows if row["export_no"] > 1]

    def make_job():
        return job(spark, str(tmp_path), work_list)

    expected = run_sql(load_query(sql), awkward_folder)
    assert_same_rows(
        landing.run_with_a_stop(make_job, first_export, later_exports, *stop).select(
            expected.column_names
        ),
        expected,
    )
    assert_same_rows(
        make_job()
        .catch_up(landing.deliver(first_export))
        .select(expected.column_names),
        expected,
    )
    assert "Passing over exports [1]" in caplog.text


@pytest.mark.parametrize(
    ("job", "stop", "sql"),
    [
        (ExportSync, "extents", "store_after_exports"),
        (LateReadings, "backfill", "late_readings"),
    ],
)
def test_export_can_span_two_triggers(
    spark, awkward_folder, sources, landing_of, tmp_path, job, stop, sql
):
    landing = landing_of("odm2_values")
    work_list = materialize(build_odm2_work_list(odm2_catalog(sources), sources))
    sorted_rows = sorted(landing.rows, key=lambda row: row["export_no"])
    last_export_indices = [
        i
        for i, row in enumerate(sorted_rows)
        if row["export_no"] == sorted_rows[-1]["export_no"]
    ]
    split_index = last_export_indices[len(last_export_indices) // 2]
    result_df = landing.run_with_a_stop(
        lambda: job(spark, str(tmp_path), work_list),
        sorted_rows[:split_index],
        sorted_rows[split_index:],
        stop,
    )
    expected = run_sql(load_query(sql), awkward_folder)
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_readings_from_split_and_out_of_order_exports_are_stored_or_flagged_late(
    spark, landing_of, tmp_path
):
    days = [datetime(2024, 1, day) for day in range(1, 6)]
    batches = [
        [(13, 1, "13", days[2], 0, 2)],
        [(11, 1, "11", days[0], 0, 2), (12, 1, "12", days[2], 0, 2)],
        [(1, 1, "1", days[1], 0, 1), (2, 1, "2", days[3], 0, 1)],
    ]
    landing = landing_of("odm2_values")
    work_list = make_df(spark, [(1, "s")], "result_id long, series_id string")
    for rows in batches:
        stream_df = landing.deliver(rows)
        stored_df = ExportSync(spark, str(tmp_path / "store"), work_list).catch_up(
            stream_df
        )
        late_df = LateReadings(spark, str(tmp_path / "late"), work_list).catch_up(
            stream_df
        )
    assert_same_rows(
        stored_df.select("ts", "value"),
        [(days[0], 11.0), (days[2], 13.0), (days[3], 2.0)],
    )
    assert_same_rows(late_df.select("value_id", "mark"), [(1, days[2])])


def test_journal_is_bounded_to_one_export_and_replays_are_idempotent(
    spark, landing_of, tmp_path
):
    def make_export(export_no):
        value_ids = range(100 * export_no + 1, 100 * export_no + 101)
        return [
            (
                value_id,
                value_id % 2,
                "1",
                NOON + timedelta(minutes=value_id),
                0,
                export_no,
            )
            for value_id in value_ids
        ]

    landing = landing_of("odm2_values")
    work_list = make_df(spark, [(0, "a"), (1, "b")], "result_id long, series_id string")
    job = LateReadings(spark, str(tmp_path / "late"), work_list)
    for export_nos in (range(1), range(1, 2), range(2, 12), range(12, 20)):
        job.catch_up(
            landing.deliver(
                [row for export_no in export_nos for row in make_export(export_no)]
            )
        )
        assert job.journal.read().count() == 100
    assert job.delivered.bitmaps.read().count() == 19

    late_row = (5_000, 0, "1", NOON, 0, 3)
    assert_same_rows(
        job.catch_up(
            landing.deliver([*make_export(0), *make_export(3), late_row])
        ).select("value_id"),
        [(5_000,)],
    )


def test_late_row_from_completed_export_does_not_overwrite_newer_reading(
    spark, landing_of, tmp_path
):
    landing = landing_of("odm2_values")
    work_list = make_df(spark, [(0, "a"), (1, "b")], "result_id long, series_id string")
    job = ExportSync(spark, str(tmp_path / "store"), work_list)
    uploads = [
        (1, 0, "1", NOON - timedelta(1), 0, 1),
        (3, 0, "3", NOON, 0, 1),
        (4, 1, "4", NOON, 0, 2),
    ]
    job.catch_up(landing.deliver(uploads))
    assert_same_rows(job.journal.read().select("value_id"), [(3,), (4,)])
    assert_same_rows(
        job.catch_up(landing.deliver([(2, 0, "2", NOON, 0, 1)])).select("value"),
        [(1.0,), (3.0,), (4.0,)],
    )


def test_delivered_ids_are_tracked_exactly(spark, tmp_path):
    value_ids = [*range(-20, 20), *range(32_750, 32_790), -32_768, -32_769, 2**62]
    rows = [(export_no, value_id) for export_no in (1, 2) for value_id in value_ids]
    delivered_ids = DeliveredIds(spark, str(tmp_path))
    for batch in (rows[::3], rows[1::3], rows[::3]):
        delivered_ids.add(make_df(spark, batch, "export_no int, value_id long"))
    assert_same_rows(
        delivered_ids.unseen(make_df(spark, rows, "export_no int, value_id long")),
        rows[2::3],
    )


def test_late_readings_can_be_backfilled(spark, landing_of, tmp_path):
    earlier_ts = datetime(2024, 1, 1)
    later_ts = datetime(2024, 2, 1)
    uploads = [
        (1, 1, "1", later_ts, -7, 1),
        (3, 1, "2", earlier_ts, -7, 2),
        (2, 1, "3", earlier_ts, -6, 3),
    ]
    job = LateReadings(
        spark,
        str(tmp_path / "late"),
        make_df(spark, [(1, "s")], "result_id long, series_id string"),
    )
    job.catch_up(landing_of("odm2_values").deliver(uploads))
    store = PointStore(spark, str(tmp_path / "store"))
    backfill(store, job.backfill)
    assert backfill(store, job.backfill).isEmpty()
    assert_same_rows(store.read(), [("s", earlier_ts, 3.0, -6.0)])


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (LatestReadingsJob, "ends", "newest_readings"),
        (HourlyStatistics, "counted", "hourly_statistics"),
    ],
)
def test_handles_duplicate_and_out_of_order_readings(
    spark, awkward_folder, landing_of, tmp_path, job, table, sql
):
    landing = landing_of("odm1_values")
    overlapping_batches = landing.rows[:900], landing.rows[600:]
    result_df = landing.run_with_a_stop(
        lambda: job(spark, str(tmp_path)), *overlapping_batches, table
    )
    assert_same_rows(result_df, slow.fetch_sql_rows(sql, awkward_folder))


def test_late_readings_are_merged_into_sessions(
    spark, awkward_folder, sources, landing_of, tmp_path
):
    def make_job():
        return ReportingSessions(spark, str(tmp_path), sources["odm2_results"])

    landing = landing_of("odm2_values")
    result_df = landing.run_with_a_stop(
        make_job, landing.rows[::2], landing.rows[1::2], "shares"
    )
    assert_same_rows(
        result_df, slow.fetch_sql_rows("reporting_sessions", awkward_folder)
    )


def test_hourly_statistics_rewrite_only_affected_site(
    spark, landing_of, tmp_path, monkeypatch
):
    monkeypatch.setattr("stillwell.storage.table.MAX_ROWS_PER_FILE", 1)
    landing = landing_of("odm1_values")
    job = HourlyStatistics(spark, str(tmp_path))
    readings = [(i, "db", i % 3, 1, 1, 1, 0, float(i), NOON, 0.0) for i in range(4)]
    files_before = set(job.catch_up(landing.deliver(readings[:3])).inputFiles())
    result_df = job.catch_up(landing.deliver(readings[3:]))
    assert len(files_before - set(result_df.inputFiles())) == 1
    assert_same_rows(
        result_df.select("site_id", "mean_value"), [(0, 1.5), (1, 1.0), (2, 2.0)]
    )
    pruned_df = job.counted.read_near(
        make_df(spark, [("db", 3, NOON)], job.counted.schema)
    )
    assert (
        "GreaterThanOrEqual(value_id,3)" in get_physical_plan(pruned_df)
        and pruned_df.count() == 1
    )


def test_new_month_partitions_need_one_shuffle_per_hourly_table(
    spark, landing_of, tmp_path, monkeypatch
):
    landing = landing_of("odm1_values")
    job = HourlyStatistics(spark, str(tmp_path))
    plan_stats = []
    for table in (job.totals, job.counted):

        def record_plan_and_write(df, folder, original_write=table._write):
            plan = get_physical_plan(df)
            plan_stats.append((plan.count(") Exchange"), "HashAggregate" in plan))
            return original_write(df, folder)

        monkeypatch.setattr(table, "_write", record_plan_and_write)

    next_month_ts = NOON + timedelta(days=40)
    readings = [
        (i, "db", 1, 1, 1, 1, 0, float(i), NOON if i < 3 else next_month_ts, 0.0)
        for i in range(5)
    ]
    job.catch_up(landing.deliver([*readings[:3], readings[0]]))
    result_df = job.catch_up(landing.deliver(readings[3:] * 2))
    assert_same_rows(
        result_df.select("hour_utc", "readings", "mean_value"),
        [(NOON, 3, 1.0), (next_month_ts, 2, 3.5)],
    )
    assert job.counted.read().count() == len(readings)
    assert plan_stats == [(1, True)] * 4


def test_sessions_rewrite_only_affected_site(spark, landing_of, tmp_path, monkeypatch):
    monkeypatch.setattr("stillwell.storage.table.MAX_ROWS_PER_FILE", 1)
    odm2_results_df = make_df(
        spark,
        [(site_id, site_id) for site_id in range(3)],
        "result_id long, sampling_feature_id long",
    )
    landing = landing_of("odm2_values")
    job = ReportingSessions(spark, str(tmp_path), odm2_results_df)
    readings = [(i, i % 3, "1", NOON, 0, 1) for i in range(4)]
    files_before = set(job.catch_up(landing.deliver(readings[:3])).inputFiles())
    sessions_df = job.catch_up(landing.deliver(readings[3:]))
    assert len(files_before - set(sessions_df.inputFiles())) == 1
    assert_same_rows(
        sessions_df.select("sampling_feature_id", "readings"), [(0, 2), (1, 1), (2, 1)]
    )


def test_late_arriving_older_response_does_not_overwrite_newer_data(
    spark, awkward_folder, sources, landing_of, tmp_path
):
    def make_job():
        return DocumentSync(spark, str(tmp_path), feed_work_list(feed_catalog(sources)))

    landing = landing_of("waterml_responses")
    sorted_rows = sorted(landing.rows, key=lambda row: row["response_id"])
    result_df = landing.run_with_a_stop(
        make_job, sorted_rows[2:], sorted_rows[:2], "points"
    )
    assert_same_rows(result_df, slow.reference_store_from_all_documents(awkward_folder))

    urls = {url for _, url in slow.fetch_sql_rows("feed_work_list", awkward_folder)}
    rejected_docs = [
        doc
        for doc in slow.documents(awkward_folder, "feed")
        if doc.url in urls and doc.verdict != "ok"
    ]
    assert_same_rows(
        make_job().rejected.read(),
        [(doc.response_id, doc.url, doc.verdict) for doc in rejected_docs],
    )
