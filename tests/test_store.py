"""Tests for tables and the point store: which files a write touches, and atomicity of failed or concurrent writes."""

from datetime import datetime
from pathlib import Path
from unittest.mock import ANY, patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from stillwell.points.store import PointStore, latest_points
from stillwell.schemas import POINTS_SCHEMA
from stillwell.storage import scratch
from stillwell.storage.files import uri_to_location
from stillwell.storage.versions import ConcurrentWriteError, VersionLog
from tests.support.awkward import write_table
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, get_physical_plan
from tests.support.stops import Stopped, stopping_before_publication

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 10) for month in (1, 2, 3))
STORED_POINTS = [
    ("a", JANUARY, 1.0, -7.0),
    ("a", FEBRUARY, 2.0, None),
    ("b", JANUARY, 3.0, -7.0),
]


@pytest.fixture
def store(spark, tmp_path):
    store = PointStore(spark, str(tmp_path / "my store 100%"))
    store.replace(make_df(spark, STORED_POINTS, POINTS_SCHEMA))
    return store


def get_current_paths(store):
    return set(store.points.versions.current().paths)


def test_upsert_resuming_from_latest_points_is_append_only(spark, store):
    paths_before = get_current_paths(store)
    changes_df = store.upsert(
        make_df(spark, [*STORED_POINTS[1:], ("a", MARCH, 4.0, -7.0)], POINTS_SCHEMA)
    )
    assert paths_before < get_current_paths(store)
    assert_same_rows(changes_df, [("a", MARCH, "insert", 4.0, -7.0, None, None)])
    assert_same_rows(store.ends(), [("a", MARCH, 4.0, -7.0), STORED_POINTS[2]])


def test_update_rewrites_only_affected_month_partition(spark, store):
    paths_before = get_current_paths(store)
    snapshot_df = store.read()
    store.upsert(make_df(spark, [("a", JANUARY, 9.0, None)], POINTS_SCHEMA))
    assert [path[-6:] for path in paths_before & get_current_paths(store)] == ["202402"]
    assert_same_rows(store.read(), [("a", JANUARY, 9.0, None), *STORED_POINTS[1:]])
    assert_same_rows(store.ends(), STORED_POINTS[1:])
    assert_same_rows(snapshot_df, STORED_POINTS)


def test_point_counts_stay_consistent_after_inserts_and_updates(spark, store):
    store.upsert(
        make_df(
            spark,
            [
                ("a", JANUARY, 9.0),
                ("a", JANUARY.replace(day=1), 9.0),
                ("c", MARCH, 1.0),
            ],
            POINTS_SCHEMA,
        )
    )
    assert_same_rows(store.extents(), latest_points(store.read()))


def test_merge_appends_new_points_without_scanning_existing_data(spark, store):
    store.ends()
    paths_before = get_current_paths(store)
    with patch.object(store.points, "_scan", wraps=store.points._scan) as scan_spy:
        assert store.merge(
            make_df(spark, [STORED_POINTS[1], ("a", MARCH, 4.0, -7.0)], POINTS_SCHEMA)
        ).failed.isEmpty()
    assert not paths_before & {
        path for call in scan_spy.call_args_list for path in call.args[0]
    }


def test_latest_point_value_can_be_decreased_and_restored(spark, store):
    store.upsert(make_df(spark, [("b", JANUARY, 0.0, -7.0)], POINTS_SCHEMA))
    store.upsert(make_df(spark, STORED_POINTS[2:], POINTS_SCHEMA))
    assert_same_rows(store.read(), STORED_POINTS)


def test_drop_resets_series_state(spark, store):
    store.ends()
    store.drop(make_df(spark, [("a",), ("unknown",), (None,)], "series_id string"))
    assert_same_rows(store.ends(), STORED_POINTS[2:])
    store.upsert(make_df(spark, STORED_POINTS[1:2], POINTS_SCHEMA))
    assert_same_rows(store.read(), STORED_POINTS[1:])
    store.drop(store.read())
    assert store.read().isEmpty() and store.ends().isEmpty()


def test_clear_removes_points_and_series_ends(store):
    store.ends()
    store.clear()
    assert store.read().isEmpty() and store.ends().isEmpty()


def test_read_range_prunes_partitions_and_pushes_down_filters(store):
    points_df = store.read_range(["a"], after=datetime(2024, 2, 1))
    assert all("month=202402" in file for file in points_df.inputFiles())
    assert "GreaterThan(ts," in get_physical_plan(
        points_df
    ) and "EqualTo(series_id,a)" in get_physical_plan(points_df)
    assert_same_rows(points_df, STORED_POINTS[1:2])
    assert store.read_range(["a", "b"], after=JANUARY, before=FEBRUARY).isEmpty()


def test_compaction_preserves_rows_and_deletes_no_files(spark, store):
    new_point = ("b", JANUARY.replace(day=20), 5.0, 0.0)
    store.upsert(make_df(spark, [new_point], POINTS_SCHEMA))
    store.points.compact()
    assert len(get_current_paths(store)) == 2
    assert_same_rows(store.read(), [*STORED_POINTS, new_point])
    unused_paths = store.points.versions.unused()
    assert len(unused_paths) == 2 and all(
        list(Path(path.removeprefix("file:")).rglob("*.parquet"))
        for path in unused_paths
    )


def test_adopted_files_are_never_modified(spark, tmp_path):
    source_path = tmp_path / "points.parquet"
    write_table(source_path, "stored_points", STORED_POINTS)
    original_bytes = source_path.read_bytes()
    store = PointStore(spark, str(tmp_path / "store"))
    store.points.adopt(str(source_path))
    store.upsert(make_df(spark, [("a", JANUARY, 9.0, None)], POINTS_SCHEMA))
    assert source_path.read_bytes() == original_bytes
    assert_same_rows(store.read(), [("a", JANUARY, 9.0, None), *STORED_POINTS[1:]])
    with pytest.raises(ConcurrentWriteError):
        store.points.adopt(str(source_path))


def test_upsert_and_drop_rewrite_only_files_containing_affected_series(spark, tmp_path):
    for series_id in "abc":
        write_table(
            tmp_path / "old points" / f"{series_id}.parquet",
            "stored_points",
            [(series_id, JANUARY, 1.0, 0.0)],
        )
    store = PointStore(spark, str(tmp_path / "store"))
    store.points.adopt(str(tmp_path / "old points"))
    store.upsert(make_df(spark, [("a", JANUARY, 2.0, 0.0)], POINTS_SCHEMA))
    store.drop(make_df(spark, [("b",)], "series_id string"))
    assert [
        Path(file).name for file in store.read().inputFiles() if "/store/" not in file
    ] == ["c.parquet"]
    assert_same_rows(store.read(), [("a", JANUARY, 2.0, 0.0), ("c", JANUARY, 1.0, 0.0)])


def test_removing_one_file_keeps_other_files_in_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stillwell.storage.table.MAX_ROWS_PER_FILE", 1)
    store = PointStore(spark, str(tmp_path))
    store.replace(make_df(spark, STORED_POINTS, POINTS_SCHEMA))
    files_before = set(store.read().inputFiles())
    store.drop(make_df(spark, [("b",)], "series_id string"))
    (removed_file,) = files_before - set(store.read().inputFiles())
    assert store.points.versions.unused() == [uri_to_location(removed_file), ANY]
    assert_same_rows(store.read(), STORED_POINTS[:2])


def test_failed_or_interrupted_write_is_not_visible_to_readers(store):
    with pytest.raises(Exception, match="disk is full"):
        store.replace(
            store.read().withColumn("value", raise_error(lit("disk is full")))
        )
    with pytest.raises(Stopped), stopping_before_publication("points"):
        store.replace(store.read().limit(1))
    assert_same_rows(store.read(), STORED_POINTS)


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    base_version = version_log.current()
    version_log.publish(base_version, ["first"])
    with pytest.raises(ConcurrentWriteError):
        version_log.publish(base_version, ["second"])
    assert version_log.current().paths == ["first"]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        scoped_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert (
            scoped_file.is_relative_to(urlparse(scratch.get_checkpoint_dir(spark)).path)
            and scoped_file.exists()
        )
    assert not scoped_file.exists() and unscoped_df.count() == 3
