"""Tests for the batch sync: incremental resume logic, reports and failure recovery."""

from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from stillwell.plans.gauges import fetch_and_load
from stillwell.plans.harvest import harvest
from stillwell.points.store import PointStore, create_scratch_store
from stillwell.reports import Reports
from stillwell.schemas import (
    CATALOG_SCHEMA,
    ODM2_VALUES_SCHEMA,
    POINTS_SCHEMA,
    RESPONSES_SCHEMA,
)
from stillwell.sources.web import HttpResponse
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table
from stillwell.sync.blocked import quarantine_table, recover_blocked_series
from stillwell.sync.load import COUNT_COLUMNS, load_new
from stillwell.sync.relational import build_upload_ingest_source
from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows, read_table_rows, to_tuples
from tests.support.frames import make_df
from tests.support.passes import recorded_passes
from tests.support.stops import Stopped, stopping_before_publication
from tests.support.waterml import make_feed_document, value


def at(seconds: float) -> datetime:
    return datetime(2024, 1, 31, 23, 59, 59) + timedelta(seconds=seconds)


UPLOAD_ROWS = [
    (1, 1, "1", at(-0.1), 0),
    (2, 1, "2", at(0.2), 0),
    (3, 1, "3", at(0.7), 0),
    (5, 1, "5", at(1), 0),
    (4, 1, "4", at(1), 0),
    (6, 1, "Ice", at(1), 0),
]
EXPECTED_AFTER_SYNC = [
    ("s1", at(0.2), 2.0, 0.0),
    ("s1", at(0.7), 3.0, 0.0),
    ("s1", at(1), 5.0, 0.0),
]


def make_upload_source(spark, rows, result_ids=(1, 2)):
    work_list = make_df(
        spark,
        [(result_id, f"s{result_id}") for result_id in result_ids],
        "result_id long, series_id string",
    )
    return build_upload_ingest_source(
        work_list, materialize(make_df(spark, rows, ODM2_VALUES_SCHEMA))
    )


@pytest.fixture
def store(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    store.upsert(make_df(spark, [("s1", at(0.7), 0.0, 0.0)], POINTS_SCHEMA))
    return store


def test_series_resumes_from_latest_timestamp_truncated_to_second(spark, store):
    load_result = load_new(store, [make_upload_source(spark, UPLOAD_ROWS)])
    assert_same_rows(store.read(), EXPECTED_AFTER_SYNC)
    counts_df = load_result.series.select(
        "series_id", "rows_dropped", "rows_loaded", "points_written", "end_ts", "failed"
    )
    assert_same_rows(
        counts_df, [("s1", 1, 4, 3, at(1), False), ("s2", 0, 0, 0, None, False)]
    )


@pytest.mark.parametrize("table", ["points", "extents"])
def test_rerun_completes_interrupted_load(spark, store, table):
    with pytest.raises(Stopped), stopping_before_publication(table):
        load_new(store, [make_upload_source(spark, UPLOAD_ROWS)])
    reopened_store = PointStore(spark, store.location)
    load_new(reopened_store, [make_upload_source(spark, UPLOAD_ROWS)])
    assert_same_rows(reopened_store.read(), EXPECTED_AFTER_SYNC)


@pytest.mark.parametrize(
    "rows",
    [
        UPLOAD_ROWS,
        [(1, 1, "1", at(-3_600), 0), (2, 1, "0", at(0.7), 0)],
        [(1, 1, "9", at(0.7), 0)],
    ],
    ids=["beyond the end", "insert within the lookback", "correction at the mark"],
)
def test_lost_write_marks_series_as_failed(spark, store, monkeypatch, rows):
    monkeypatch.setattr(store.points, "_write", lambda df, folder: [])
    load_result = load_new(
        store, [make_upload_source(spark, rows)], lookback=timedelta(days=1)
    )
    assert to_tuples(load_result.series.filter("failed").select("series_id")) == [
        ("s1",)
    ]


def test_corrupted_write_marks_series_as_failed(spark, store, monkeypatch):
    original_write = store.points._write
    monkeypatch.setattr(
        store.points,
        "_write",
        lambda df, folder: original_write(df.replace(5.0, 6.0), folder),
    )
    assert to_tuples(
        load_new(store, [make_upload_source(spark, UPLOAD_ROWS)])
        .series.filter("failed")
        .select("series_id")
    ) == [("s1",)]


@pytest.mark.parametrize(
    "stop",
    [("points", 0), ("points", 1)],
    ids=["before the deletion", "before the load"],
)
def test_blocked_series_recovery_is_restartable_and_series_stays_unblocked(
    spark, store, stop
):
    now, future_ts = at(100), at(10**8)
    future_points = [("s1", future_ts, 9.0, 0.0), ("unlisted", future_ts, 9.0, None)]
    store.upsert(make_df(spark, future_points, POINTS_SCHEMA))
    rows = [*UPLOAD_ROWS, (7, 1, "9", future_ts, 0), (8, 2, "8", at(0), 0)]
    with pytest.raises(Stopped), stopping_before_publication(*stop):
        recover_blocked_series(store, [make_upload_source(spark, rows)], now)
    for _ in range(2):
        recover_blocked_series(store, [make_upload_source(spark, rows)], now)
        assert_same_rows(store.read(), EXPECTED_AFTER_SYNC)
        assert_same_rows(quarantine_table(store).read(), future_points)

    load_new(
        store,
        [make_upload_source(spark, [*rows, (9, 1, "7", now, 0)])],
        future_after=now,
    )
    assert_same_rows(
        store.read(),
        [*EXPECTED_AFTER_SYNC, ("s1", now, 7.0, 0.0), ("s2", at(0), 8.0, 0.0)],
    )


# One HTTP response for each verdict that rejects a feed document. The corrupt responses are synthetic.
REJECTED_RESPONSES = {
    "fetch_failed": HttpResponse(503),
    "empty": HttpResponse(200, ""),
    "malformed": HttpResponse(200, "<ns1:timeSeries"),
    "no_series": HttpResponse(200, "<html><p>Back soon</p></html>"),
    "no_sentinel": HttpResponse(
        200, make_feed_document(value("2024-02-15", "2"), sentinel="")
    ),
    "no_values": HttpResponse(
        200, make_feed_document().replace("ns1:values", "ns1:notes")
    ),
    "empty_value": HttpResponse(200, make_feed_document(value("2024-02-15", ""))),
    "bad_time": HttpResponse(200, make_feed_document(value("2024-02-30", "2"))),
}


def test_failed_month_is_refetched_on_next_run(spark, tmp_path):
    documents_by_month = {
        f"2024-0{month}": make_feed_document(value(f"2024-0{month}-15", str(month)))
        for month in (2, 3)
    }
    documents_by_month["2024-01"] = make_feed_document(
        value("2024-01-15", "1"), value("2024-02-15", "-1")
    )
    february_responses = REJECTED_RESPONSES | {
        "no_points": HttpResponse(200, make_feed_document())
    }
    gauges = [
        {
            "series_id": f"usgs_{name}",
            "source_organization": "USGS",
            "source_url": f"{name}?startDT=2024-01-01",
        }
        for name in february_responses
    ]
    store = PointStore(spark, f"{tmp_path}/store")
    responses = Table(spark, f"{tmp_path}/responses", RESPONSES_SCHEMA)

    def run_and_get_waiting_series(failing_month):
        def transport(url):
            month = url[-10:-3]
            return (
                february_responses[url.split("?")[0]]
                if month == failing_month
                else HttpResponse(200, documents_by_month[month])
            )

        reports = Reports(spark)
        fetch_and_load(
            make_df(spark, gauges, CATALOG_SCHEMA),
            store,
            responses,
            reports,
            transport,
            date(2024, 3, 20),
        )
        return reports.read("waiting_series").select(
            "series_id", "fetch_url", "verdict"
        )

    gaps = [
        (f"usgs_{name}", f"{name}?startDT=2024-02-01&endDT=2024-02-29", name)
        for name in REJECTED_RESPONSES
    ]
    unaffected_points = [("usgs_no_points", reading) for reading in (1.0, -1.0, 3.0)]
    assert_same_rows(run_and_get_waiting_series(failing_month="2024-02"), gaps)
    assert_same_rows(
        store.read().select("series_id", "value"),
        [(gap[0], 1.0) for gap in gaps] + unaffected_points,
    )

    assert run_and_get_waiting_series(failing_month=None).isEmpty()
    recovered_points = [(gap[0], float(month)) for gap in gaps for month in (1, 2, 3)]
    assert_same_rows(
        store.read().select("series_id", "value"), recovered_points + unaffected_points
    )


def test_harvest_follows_complete_links_and_reports_sites_without_series(
    spark, awkward_folder, tmp_path
):
    recorded_rows = read_table_rows(awkward_folder, "waterml_responses")
    responses_by_url = {
        row["url"]: HttpResponse(row["status"], row["body"])
        for row in slow.get_latest_responses(recorded_rows).values()
    }
    responses = Table(spark, str(tmp_path), RESPONSES_SCHEMA)
    reports = Reports(spark)
    site_lists_df = make_df(spark, recorded_rows, RESPONSES_SCHEMA)
    store = create_scratch_store(spark, awkward_folder)

    requests_df = harvest(
        site_lists_df,
        responses,
        store,
        reports,
        lambda url: responses_by_url.get(url, HttpResponse(404)),
    )
    assert_same_rows(requests_df, slow.reference_harvest(awkward_folder))
    assert sorted(row.points_written for row in requests_df.collect()) == [0, 0, 1, 1]
    assert_same_rows(
        reports.read("sites_without_series").select("site_id"),
        [("007",), ("2",), ("3",)],
    )
    assert (
        responses.read().count()
        == responses.read().select("url").distinct().count()
        == 8
    )


def test_batch_is_computed_once_and_new_points_bypass_merge(spark_as_if_huge, tmp_path):
    spark = spark_as_if_huge
    exports_path = f"{tmp_path}/exports"
    store = PointStore(spark, f"{tmp_path}/store")
    store.replace(make_df(spark, [("s1", at(0), 0.0, 0.0)], POINTS_SCHEMA))
    make_df(
        spark, [(i, 1, "7", at(i), 0) for i in range(100)], ODM2_VALUES_SCHEMA
    ).write.parquet(exports_path)
    source = build_upload_ingest_source(
        make_df(spark, [(1, "s1")], "result_id long, series_id string"),
        spark.read.parquet(exports_path),
    )

    with recorded_passes() as scanned_paths, patch.object(
        store, "merge", wraps=store.merge
    ) as merge_spy:
        load_new(store, [source])
    # The first scan reads only the key columns, to detect hot keys.
    assert sum(path.endswith(exports_path) for path in scanned_paths) == 2
    assert_same_rows(merge_spy.call_args.args[0], [("s1", at(0), 7.0, 0.0)])
    assert_same_rows(store.read(), [("s1", at(i), 7.0, 0.0) for i in range(100)])


@pytest.mark.parametrize("lookback", [timedelta(0), timedelta(hours=1)])
def test_handles_edge_case_readings_around_watermark(
    spark_as_if_huge, tmp_path, lookback
):
    spark = spark_as_if_huge
    store = PointStore(spark_as_if_huge, str(tmp_path))
    store.replace(
        make_df(
            spark, [("s1", at(0.2), 1.0, 0.0), ("s1", at(0.7), 1.0, 0.0)], POINTS_SCHEMA
        )
    )
    work_list = make_df(
        spark,
        [(1, "s1"), (2, "unstored"), (3, None), (4, "silent")],
        "result_id long, series_id string",
    )
    rows = [
        (i, 1, str(i), at(seconds), 0)
        for i, seconds in enumerate((-7_200, 0.2, 0.5, 0.7, 0.9, 1, 1))
    ]
    rows += [
        rows[-1],
        (7, 1, None, at(1), 0),
        (8, 1, "8", None, 0),
        (9, None, "9", at(1), 0),
    ]
    rows += [
        (10, 2, "10", at(-7_200), 0),
        (11, 2, "11", None, 0),
        (12, 3, "12", at(1), 0),
    ]

    load_result = load_new(
        store,
        [
            build_upload_ingest_source(
                work_list, make_df(spark, rows, ODM2_VALUES_SCHEMA)
            )
        ],
        lookback,
    )
    inserted_points = [
        ("s1", at(0.5), 2.0),
        ("s1", at(0.9), 4.0),
        ("s1", at(1), 6.0),
        ("unstored", at(-7_200), 10.0),
    ]
    inserted_points += [(None, at(1), 12.0)]
    assert_same_rows(
        store.read().drop("utc_offset"),
        [("s1", at(0.2), 1.0), ("s1", at(0.7), 3.0), *inserted_points],
    )
    expected_changes = [
        ("s1", at(0.7), 3.0, "update"),
        *[(*point, "insert") for point in inserted_points],
    ]
    assert_same_rows(
        load_result.changes.select("series_id", "ts", "value", "change"),
        expected_changes,
    )
    expected_counts = [
        ("s1", 10, 2, 1, 7, 5),
        ("unstored", 2, 1, 0, 1, 1),
        ("silent", 0, 0, 0, 0, 0),
        (None, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        load_result.series.filter("NOT failed").select("series_id", *COUNT_COLUMNS),
        expected_counts,
    )


def test_empty_source_leaves_store_unchanged(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    store.replace(make_df(spark, EXPECTED_AFTER_SYNC, POINTS_SCHEMA))
    assert load_new(store, [make_upload_source(spark, [])]).changes.isEmpty()
    assert_same_rows(store.read(), EXPECTED_AFTER_SYNC)
