"""Tests for the per-series and per-network update summaries."""

from datetime import datetime

import pytest

from stillwell.catalog.published import PublishedCatalog
from stillwell.plans.update import Update, summarize_by_network
from stillwell.points.store import PointStore
from stillwell.reports import Reports
from stillwell.schemas import POINTS_SCHEMA
from stillwell.sources.tables import Sources
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, get_physical_plan

EARLY = datetime(2024, 1, 10)
LATE = datetime(2024, 2, 10)


@pytest.fixture(scope="module")
def update(spark_as_if_huge, tmp_path_factory):
    spark = spark_as_if_huge
    folder = tmp_path_factory.mktemp("update")
    catalog = PublishedCatalog(spark, f"{folder}/catalog")
    store = PointStore(spark, f"{folder}/store")
    catalog_rows = [
        ("north", "shared"),
        ("north", "shared"),
        (None, "shared"),
        ("north", "unstored"),
        ("south", None),
    ]
    catalog.replace(make_df(spark, catalog_rows, "network string, series_id string"))
    stored_points = [
        ("shared", EARLY, 9.0),
        ("shared", LATE, 2.0),
        ("unlisted", LATE, 3.0),
        (None, LATE, 4.0),
    ]
    store.replace(make_df(spark, stored_points, POINTS_SCHEMA))
    return Update(
        Sources.empty(spark),
        catalog,
        store,
        Reports(spark),
        rebuild_catalog=False,
        sync=False,
    )


def test_summaries_handle_duplicate_null_key_and_unstored_series(update):
    summary_df = update.run()
    assert_same_rows(
        summary_df,
        [("shared", 3, 2, 0, 2, LATE, 2.0), ("unstored", 1, 0, 0, 0, None, None)],
    )
    expected_networks = [
        ("north", 3, 2, 0, 0, 2, LATE),
        (None, 1, 1, 0, 0, 2, LATE),
        ("south", 1, 0, 0, 0, 0, None),
    ]
    assert_same_rows(
        summarize_by_network(summary_df, update.catalog.read()), expected_networks
    )


def test_network_summary_uses_one_join_and_skips_pre_update_counts(update):
    plan = get_physical_plan(summarize_by_network(update.run(), update.catalog.read()))
    assert plan.count(") SortMergeJoin") == 1
    assert plan.count(") Scan parquet") == 3
