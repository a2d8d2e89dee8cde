"""End-to-end tests for the CLI commands."""

import pytest

from stillwell.catalog.published import PublishedCatalog
from stillwell.cli import main
from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows


def test_update_networks_updates_single_network_without_feed(
    spark, awkward_folder, tmp_path
):
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("catalog", "store", "reports")
    ]
    main(
        [
            "update-networks",
            f"--sources={awkward_folder}",
            *path_args,
            "--network=Gauges",
        ]
    )
    assert (
        PublishedCatalog(spark, f"{tmp_path}/catalog")
        .read()
        .filter("site_id IS NULL")
        .isEmpty()
    )
    (report_dir,) = (tmp_path / "reports").iterdir()
    assert_same_rows(
        spark.read.parquet(f"{report_dir}/series").select("series_id"),
        [("wof_A_1_Stage_m_0_1_1",)],
    )


def test_query_command_resolves_query_by_name(spark, awkward_folder, tmp_path):
    main(
        [
            "query",
            "--name=points.series_bounds",
            f"--sources={awkward_folder}",
            f"--out={tmp_path}/bounds",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bounds"),
        slow.fetch_sql_rows("first_and_last_points", awkward_folder),
    )
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "--name=points.unknown", f"--sources={awkward_folder}"])
