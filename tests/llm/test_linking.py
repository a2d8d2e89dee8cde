"""Tests for union-find and for finding connected components in buckets without enumerating all pairs."""

import re
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit

from stillwell.llm.buckets import find_connected_components, filter_shared_buckets
from stillwell.llm.parity import similarity_prefilters, build_parity_sketches
from stillwell.llm.prefixes import build_prefix_postings
from stillwell.llm.staging import stage
from stillwell.llm.union_find import UnionFind
from tests.llm.corpus import least_reachable
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.frames import make_df, get_physical_plan


class CountingSimilarity:
    """Similarity stub that matches numbers differing by at most ``reach`` and counts the pairs it verifies."""

    def __init__(self, reach):
        self.reach, self.asked = reach, 0

    def confirm(self, pairs_df):
        pairs_df = stage(pairs_df)
        self.asked += pairs_df.count()
        return pairs_df.filter(F.abs(col("a") - col("b")) <= self.reach)

    def sketches(self, nodes_df):
        return nodes_df.withColumn("set_size", lit(10_000))

    def prefixes(self, nodes_df):
        bucket = floor(col("node") / self.reach)
        return nodes_df.withColumns(
            {
                "bucket": explode(array(bucket, bucket + 1)),
                "length": lit(1),
                "room": lit(1),
            }
        )

    def may_match(self):
        return F.abs(col("a.node") - col("b.node")) <= 2 * self.reach, lit(True)


def run_bucket_linking(spark, buckets, similarity):
    rows = [
        (bucket_id, node) for bucket_id, nodes in enumerate(buckets) for node in nodes
    ]
    postings_df = make_df(spark, rows, "bucket long, node long")
    return find_connected_components(
        filter_shared_buckets(postings_df), similarity
    ).find(postings_df.select("node").distinct(), "node", "root")


def test_incremental_unions_merge_chain_and_star_graphs(spark, chance):
    chain = chance.sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *pairwise(range(100, 140)),
        *[(999, leaf) for leaf in range(200, 500)],
        (7, 7),
        (3, 120),
    ]
    union_find = UnionFind(spark)
    for batch in (edges[::2], edges[1::2], []):
        union_find.union(make_df(spark, batch, "a long, b long"))
    assert_same_rows(
        union_find.find(spark.range(1_000), "id", "root"),
        least_reachable(range(1_000), edges).items(),
    )


@pytest.mark.parametrize("are_few", [True, False])
def test_union_find_shuffles_only_large_edge_sets(spark, chance, monkeypatch, are_few):
    has_exchange = []

    def record_exchange_and_stage(df):
        has_exchange.append("Exchange" in get_physical_plan(df))
        return stage(df)

    monkeypatch.setattr("stillwell.llm.union_find.stage", record_exchange_and_stage)
    if not are_few:
        monkeypatch.setattr("stillwell.llm.staging.SMALL_TABLE_BYTES", 0)
    edges = [*pairwise(chance.sample(range(12), 12)), *pairwise(range(20, 26))]
    union_find = UnionFind(spark)
    union_find.union(make_df(spark, edges, "a long, b long"))
    assert_same_rows(
        union_find.find(spark.range(30), "id", "root"),
        least_reachable(range(30), edges).items(),
    )
    assert any(has_exchange[1:]) != are_few


def test_bucket_linking_has_no_missing_or_spurious_edges(spark, chance, monkeypatch):
    monkeypatch.setattr("stillwell.llm.buckets.TILE_MEMBERS", 16)
    buckets = [chance.sample(range(1_000), size) for size in (1, 2, 3, 10, 40, 200)]
    roots = dict(to_tuples(run_bucket_linking(spark, buckets, CountingSimilarity(3))))
    assert all(
        roots[a] == roots[b]
        for nodes in buckets
        for a, b in combinations(nodes, 2)
        if abs(a - b) <= 3
    )
    true_roots = least_reachable(
        roots, [(a, b) for a, b in combinations(roots, 2) if abs(a - b) <= 3]
    )
    assert all(true_roots[node] == true_roots[root] for node, root in roots.items())


def test_large_cluster_needs_linear_comparisons_despite_dissimilar_pivot(spark):
    cluster = range(100_000, 105_000)
    similarity = CountingSimilarity(5_000)
    assert_same_rows(
        run_bucket_linking(spark, [[0, *cluster]], similarity),
        [(0, 0), *[(node, cluster[0]) for node in cluster]],
    )
    assert similarity.asked <= 2 * len(cluster)


def test_prefix_filter_finds_all_similar_pairs(spark, chance, monkeypatch):
    monkeypatch.setattr("stillwell.llm.prefixes.TILE_SETS", 100)
    sets = [set(chance.sample(range(22), chance.randint(14, 22))) for _ in range(150)]
    sets += [
        {*range(100, 140), *range(1_000 * i, 1_000 * i + i % 12)} for i in range(1, 100)
    ]
    sets_df = make_df(
        spark,
        [(node, list(members)) for node, members in enumerate(sets)],
        "node long, members array<long>",
    )
    postings_df = stage(build_prefix_postings(sets_df, len(sets), Fraction(4, 5)))
    pairs_df = (
        postings_df.alias("a")
        .join(postings_df.alias("b"), "bucket")
        .filter("a.length <= b.room AND b.length <= a.room")
    )
    candidate_pairs = set(
        to_tuples(pairs_df.filter("a.node < b.node").select("a.node", "b.node"))
    )
    all_pairs = combinations(enumerate(sets), 2)
    similar_pairs = {
        (a, b)
        for (a, set_a), (b, set_b) in all_pairs
        if 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
    }
    assert similar_pairs <= candidate_pairs and all(
        a < 150 for a, _ in candidate_pairs - similar_pairs
    )


def test_bitmap_prefilters_accept_similar_sets_and_reject_near_misses_at_any_width(
    spark, chance
):
    sets = []
    for size in (100, 1_100, 2_300, 5_000, 9_000):
        members = [chance.getrandbits(64) - 2**63 for _ in range(2 * size)]
        sets += [
            members[:size],
            members[: size * 4 // 5],
            members[size // 6 : size + size // 6],
        ]
    sketches_df = build_parity_sketches(
        make_df(spark, [*enumerate(sets)], "node long, members array<long>")
    )
    coarse_filter, fine_filter = similarity_prefilters(Fraction(4, 5))
    pairs_df = sketches_df.alias("a").join(
        sketches_df.alias("b"),
        (col("a.node") < col("b.node")) & coarse_filter & fine_filter,
    )
    assert_same_rows(
        pairs_df.select("a.node", "b.node"),
        [(node, node + 1) for node in range(0, len(sets), 3)],
    )


def test_bitmap_comparison_stays_under_jit_method_size_limit(spark, capsys):
    jit_method_size_limit = 8_000
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sketches_df = build_parity_sketches(
        make_df(session, [(1, [5, 6]), (2, [5, 7])], "node long, members array<long>")
    )
    members_df = sketches_df.withColumn("bucket", col("node") % 2).hint("merge")
    coarse_filter, _ = similarity_prefilters(Fraction(4, 5))
    pairs_df = members_df.alias("a").join(
        members_df.alias("b"), (col("a.bucket") == col("b.bucket")) & coarse_filter
    )
    pairs_df.select("a.node", "b.node").explain("codegen")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan := capsys.readouterr().out
    )
    assert re.search(r"\*\(\d+\) SortMergeJoin", plan)
    assert max(map(int, method_sizes)) < jit_method_size_limit
