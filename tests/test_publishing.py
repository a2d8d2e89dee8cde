"""Tests for publishing the catalog and exporting the download files."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stillwell.catalog.odm1 import networks, odm1_catalog, unregistered_databases
from stillwell.catalog.published import (
    EmptiedNetworkError,
    EmptyCatalogError,
    PublishedCatalog,
)
from stillwell.catalog.queries import build_odm1_catalog
from stillwell.points.downloads import DOWNLOAD_SCHEMA, DownloadExport
from stillwell.sources.tables import Sources
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df


@pytest.fixture(scope="module")
def sources(spark, awkward_folder):
    return Sources.from_folder(spark, awkward_folder)


def test_refresh_with_empty_source_keeps_existing_catalog_unless_allowed(
    spark, sources, tmp_path
):
    catalog = PublishedCatalog(spark, str(tmp_path))
    gauges_df = sources["feed_series"]
    catalog.append(gauges_df.limit(1))
    gauge_only_sources = Sources.empty(spark).with_tables(feed_series=gauges_df)
    with pytest.raises(EmptyCatalogError, match="odm1, odm2"):
        catalog.refresh(gauge_only_sources)
    assert catalog.read().count() == 1

    catalog.refresh(gauge_only_sources, allow_empty=True)
    assert_same_rows(
        catalog.read().select("catalog_id"),
        [(i + 1,) for i in range(gauges_df.count())],
    )


def test_publish_that_empties_network_is_rejected_unless_allowed(spark, tmp_path):
    schema = "network string, series_id string"
    catalog = PublishedCatalog(spark, str(tmp_path))
    published_rows = [
        ("North", "a"),
        ("North", "b"),
        ("North", "b"),
        (None, None),
        ("South", "c"),
    ]
    catalog.publish(make_df(spark, published_rows, schema))
    new_catalog_df = make_df(spark, [("South", "a")], schema)
    extents_df = make_df(spark, [("b", 7)], "series_id string, points long")
    with pytest.raises(EmptiedNetworkError, match="None, 'North'"):
        catalog.publish(new_catalog_df)

    expected_report = [
        ("North", 3, 0, 3, 1, 7, False),
        (None, 1, 0, 1, 0, 0, False),
        ("South", 1, 1, 1, 1, 0, False),
    ]
    assert_same_rows(
        catalog.publish_with_report(new_catalog_df, extents_df), expected_report
    )
    catalog.publish(new_catalog_df, allow_emptied_networks=True)
    assert_same_rows(catalog.read().select("network", "series_id"), new_catalog_df)


def test_empty_database_does_not_remove_its_network_from_catalog(
    spark, sample_folder, tmp_path
):
    all_sources = Sources.from_folder(spark, sample_folder)
    catalog = PublishedCatalog(spark, str(tmp_path))
    catalog.refresh(all_sources, ("odm1",))
    emptied_source = networks(all_sources).first()
    remaining_series_df = all_sources["odm1_series"].filter(
        col("source_name") != emptied_source.source_name
    )
    with pytest.raises(EmptiedNetworkError) as exc_info:
        catalog.refresh(
            all_sources.with_tables(odm1_series=remaining_series_df), ("odm1",)
        )
    assert (
        exc_info.value.networks == [emptied_source.network]
        and catalog.versions.current().number == 1
    )


def test_unregistered_databases_are_reported(sources):
    assert_same_rows(unregistered_databases(sources), [("unregistered", 1)])


def test_odm1_rows_are_written_sorted_by_site_and_variable(spark, sample_folder):
    files = sorted(build_odm1_catalog(spark, sample_folder).inputFiles())
    rows = [
        row
        for file in files
        for row in pq.read_table(file, partitioning=None).to_pylist()
    ]
    sort_keys = [(row["site_code"] or "", row["variable_code"]) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_export_is_sorted_partitioned_by_network_and_replaces_previous_export(
    spark, sources, tmp_path
):
    downloads = DownloadExport(spark, str(tmp_path))
    points_df = sources["stored_points"]
    catalog_df = odm1_catalog(sources)
    downloads.export(points_df, catalog_df)
    networks_by_partition = {}
    for path in Path(downloads.folder().removeprefix("file:")).glob("*/*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == DOWNLOAD_SCHEMA.names
        sort_keys = [(row[1], row[5]) for row in rows]
        assert sort_keys == sorted(sort_keys)
        networks_by_partition.setdefault(path.parent.name, set()).update(
            row[0] for row in rows
        )
    assert sorted(map(sorted, networks_by_partition.values())) == [
        ["Gauges"],
        ["Lac é/=%*"],
    ]

    downloads.export(points_df.limit(0), catalog_df)
    assert downloads.read().isEmpty()
