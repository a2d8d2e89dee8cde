"""Tests that filters built from key DataFrames are pushed down to the Parquet scan."""

from datetime import datetime

import duckdb
import pytest

from stillwell.operators import pruning
from stillwell.operators.pruning import build_key_filter
from stillwell.points.store import PointStore
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, count_scanned_rows

NEW_YEAR_SQL_LITERAL = "timestamp_ntz'2024-01-01 00:00:00'"


@pytest.fixture
def store_in_many_files(spark, tmp_path):
    """Return a point store with 400 series of 50 points each, spread over 40 files."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    store = PointStore(session, str(tmp_path))
    columns = (
        "printf('s%03d', id % 400) AS series_id",
        f"{NEW_YEAR_SQL_LITERAL} + make_dt_interval(0, int(id div 400)) AS ts",
    )
    store.replace(session.range(20_000).selectExpr(*columns, "1D AS value"))
    return store


def test_scan_is_pruned_for_sparse_keys(store_in_many_files):
    store = store_in_many_files
    rows = [(key, datetime(2024, 1, 1)) for key in ("s003", "s200", "s398")]
    keys_df = make_df(store.points.spark, rows, "series_id string, ts timestamp_ntz")
    assert store.read_range(keys_df).count() == 150
    assert_same_rows(store.points.read_near(keys_df).select("series_id", "ts"), rows)
    for result_df in (store.read_range(keys_df), store.points.read_near(keys_df)):
        assert count_scanned_rows(result_df) <= 2_000


def test_keys_over_in_list_limit_still_prune_and_return_same_points(
    store_in_many_files, monkeypatch
):
    monkeypatch.setattr(pruning, "LISTED_KEYS", 4)
    store = store_in_many_files
    series_ids = [f"s{i:03d}" for i in (1, 3, 5, 391, 393, 395)]
    keys_df = make_df(
        store.points.spark, [(key,) for key in series_ids], "series_id string"
    )
    assert_same_rows(store.read_range(keys_df), store.read_range(series_ids))
    assert (
        count_scanned_rows(
            store.read().filter(build_key_filter(keys_df, "series_id").condition)
        )
        <= 2_000
    )


@pytest.mark.parametrize("listed", [4_096, 3])
@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("string", ["", "'", "\\", "é", "￿", "😀", "a\nb", *map(str, range(200))]),
        ("long", [-(2**63), 2**63 - 1, *range(-100, 100), 10**12]),
    ],
)
def test_key_filter_has_no_false_negatives(spark, monkeypatch, kind, keys, listed):
    monkeypatch.setattr(pruning, "LISTED_KEYS", listed)
    all_keys_df = make_df(spark, [(key,) for key in [*keys, None]], f"key {kind}")
    for requested_keys in (keys[::2], keys[1::2], []):
        key_filter = build_key_filter(
            make_df(spark, [(key,) for key in [*requested_keys, None]], f"key {kind}"),
            "key",
        )
        matched_keys = {
            row.key for row in all_keys_df.filter(key_filter.condition).collect()
        }
        assert (
            matched_keys == set(requested_keys)
            if key_filter.exact
            else matched_keys >= set(requested_keys)
        )


def test_bloom_filter_is_written_when_series_cardinality_exceeds_dictionary_limit(
    spark, tmp_path
):
    columns = (
        "sha2(string(id), 256) AS series_id",
        f"{NEW_YEAR_SQL_LITERAL} AS ts",
        "1D AS value",
    )
    PointStore(spark, str(tmp_path)).replace(spark.range(5_000).selectExpr(*columns))
    bloom_chunks_sql = f"FROM parquet_metadata('{tmp_path}/points/data/**/*.parquet') WHERE bloom_filter_offset IS NOT NULL"
    assert duckdb.sql(
        f"SELECT DISTINCT path_in_schema {bloom_chunks_sql}"
    ).fetchall() == [("series_id",)]
