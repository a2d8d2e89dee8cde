"""Tests that the shared operators return complete results and spread hot keys and dense locations across tasks."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from stillwell.catalog.sites import group_colocated_sites, find_nearest_gauges
from stillwell.operators.components import connected_components
from stillwell.operators.joins import estimated_bytes, join_lookup, salt_counts
from stillwell.operators.numbering import number_rows
from stillwell.operators.quantiles import exact_quantiles, lower_median
from stillwell.operators.slices import with_neighbors, with_slices
from stillwell.schemas import FEED_SERIES_SCHEMA, ODM_SITES_SCHEMA
from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.frames import make_df, get_physical_plan


@pytest.fixture
def chance():
    return random.Random(11)


def run_skewed_join(spark, how="inner"):
    skewed_df = spark.range(3_000).select(
        when(col("id") < 2_900, 0).otherwise(col("id")).alias("key"), "id"
    )
    lookup_df = make_df(
        spark, [(0, "a"), (2_950, "b"), (None, "c")], "key long, label string"
    )
    return join_lookup(skewed_df, lookup_df, ["key"], how)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, spark_as_if_huge, how):
    broadcast_df = run_skewed_join(spark, how)
    salted_df = run_skewed_join(spark_as_if_huge, how)
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    partition_sizes = Counter(
        to_tuples(run_skewed_join(session).select(spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 1_000


def test_lookup_rows_are_replicated_only_for_hot_keys(spark_as_if_huge):
    key = (
        when(col("id") < 4_000, 0)
        .when(col("id") < 6_000, 1)
        .otherwise(col("id") % 100 + 2)
    )
    df = spark_as_if_huge.range(8_000).select(key.alias("key"))
    salts_per_key = dict(to_tuples(df.select("key", salt_counts(df, xxhash64("key")))))
    assert salts_per_key == {0: 16, 1: 8} | dict.fromkeys(range(2, 102), 1)


def test_exploded_lookup_with_underestimated_size_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    lookup_df = session.range(1).select(
        explode(sequence("id", lit(50_000))).alias("id")
    )
    assert estimated_bytes(lookup_df) < 10_000
    assert "Broadcast" not in get_physical_plan(
        join_lookup(session.range(10**6), lookup_df, ["id"])
    )


def test_slices_stay_ordered_and_bounded_on_skewed_data(spark_as_if_huge):
    times = [-(10**15), *range(5_000), 10**15]
    df = make_df(
        spark_as_if_huge,
        [("hot", time) for time in times] + [("cold", 1)],
        "key string, time long",
    )
    slice_ids = [
        slice_id
        for key, _, slice_id in sorted(to_tuples(with_slices(df, ["key"], "time")))
        if key == "hot"
    ]
    assert slice_ids == sorted(slice_ids) and len(slice_ids) == len(times)
    assert max(Counter(slice_ids).values()) <= 64


@pytest.mark.parametrize("slice_rows", [32, 200, 10**6])
def test_neighbors_are_found_across_slice_boundaries(spark, slice_rows):
    session = spark.newSession()
    session.conf.set("spark.stillwell.sliceRows", slice_rows)
    df = session.range(2_000).select((col("id") % 2).alias("key"), "id")
    neighbors_df, window_cols = with_neighbors(df, ["key"], ["id"], "id", reach=3)
    expected = [
        [n if 0 <= n < 2_000 else None for n in range(row_id - 6, row_id + 7, 2)]
        for row_id in range(2_000)
    ]
    assert_same_rows(neighbors_df.select(window_cols), expected)


def test_quantiles_are_exact(spark_as_if_huge, chance):
    groups = {
        "varied": [chance.gauss(0, 1) for _ in range(1_000)],
        "repeated": [5.0] * 900 + [float(i) for i in range(101)],
        "zeros": [0.0, -0.0],
        "single": [3.0],
    }
    df = make_df(
        spark_as_if_huge,
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v double",
    )
    probabilities = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p97": 0.97, "greatest": 1.0}
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "v", probabilities), expected)
    expected_medians = [
        (key, sorted(values)[(len(values) - 1) // 2]) for key, values in groups.items()
    ]
    assert_same_rows(lower_median(df, ["key"], "v", "middle"), expected_medians)


def test_rows_are_numbered_across_range_partitions(spark, chance):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    words = [chance.choice("aZé澄") * chance.randint(1, 9) for _ in range(500)]
    numbered_df = number_rows(
        make_df(session, [(word,) for word in [*words, None]], "word string"),
        ["word"],
        "no",
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert_same_rows(numbered_df, enumerate([None, *sorted(words)], 1))


def test_connected_components_handles_long_chains_and_stars(spark, chance):
    chain = chance.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(100, 400)],
        (7_000, 7_000),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a long, b long")), expected
    )


def generate_clustered_locations(rng, count):
    """Generate coordinate clusters of varying density, including one across the date line and one around the pole."""
    clusters = [
        (40, -111, 0.00002),
        (40.0021, -111, 0.0002),
        (40.1, -111, 0.3),
        (0, 180, 0.004),
    ]
    locations = [
        (89.999 + rng.random() / 1_000, rng.uniform(-180, 180)) for _ in range(count)
    ]
    for latitude, longitude, spread in clusters * count:
        jittered_longitude = longitude + rng.uniform(-spread, spread)
        locations.append(
            (
                latitude + rng.uniform(-spread, spread),
                (jittered_longitude + 180) % 360 - 180,
            )
        )
    return locations + locations[:5]


def make_site_and_gauge_dfs(spark, sites, gauges):
    site_rows = [
        (site_id, "db", "code", None, *location)
        for site_id, location in enumerate(sites)
    ]
    columns = ("site_code", "latitude", "longitude", "is_active")
    gauge_rows = [
        dict(zip(columns, (str(gauge_id), *location, 1), strict=True))
        for gauge_id, location in enumerate(gauges)
    ]
    return make_df(spark, site_rows, ODM_SITES_SCHEMA), make_df(
        spark, gauge_rows, FEED_SERIES_SCHEMA
    )


def test_finds_nearest_gauge_in_dense_clusters(spark, chance):
    sites = [*generate_clustered_locations(chance, 20), (10.0, 10.0)]
    gauges = generate_clustered_locations(chance, 45)
    expected = []
    for site_id, site in enumerate(sites):
        distance, code = min(
            (slow.distance_m(site, gauge), str(code))
            for code, gauge in enumerate(gauges)
        )
        expected.append(
            ("db", site_id, code, distance)
            if distance <= 25_000
            else ("db", site_id, None, None)
        )
    assert_same_rows(
        find_nearest_gauges(*make_site_and_gauge_dfs(spark, sites, gauges)), expected
    )


def test_groups_colocated_sites_in_dense_clusters(spark, chance):
    sites = generate_clustered_locations(chance, 60)
    gauges = generate_clustered_locations(chance, 10)
    locations = [(f"db:{n}", *site) for n, site in enumerate(sites)] + [
        (f"feed:{n}", *g) for n, g in enumerate(gauges)
    ]
    assert_same_rows(
        group_colocated_sites(
            *make_site_and_gauge_dfs(spark, sites, gauges), radius_m=213
        ),
        slow.reference_site_clusters(locations, 213),
    )
