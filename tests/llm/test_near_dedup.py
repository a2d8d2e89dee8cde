"""Tests for near-duplicate detection against a brute-force reference that compares every pair of documents."""

import numpy as np
import pytest

from stillwell.llm.hamming import HammingIndex
from stillwell.llm.near_dedup import near_duplicates, drop_near_duplicates
from stillwell.llm.queries import find_near_duplicates
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_random_text,
    cluster_by_jaccard,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df


def word_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_components(rows, shingle_size, threshold_percent):
    components = cluster_by_jaccard(
        {
            doc_id: word_shingles(text, shingle_size)
            for doc_id, text in rows
            if doc_id is not None
        },
        threshold_percent,
    )
    return [
        (
            doc_id,
            len(word_shingles(text, shingle_size)),
            components.get(doc_id),
            doc_id == components.get(doc_id),
        )
        for doc_id, text in rows
    ]


def test_query_matches_brute_force(spark, sample_folder, sample_texts):
    expected = reference_components(sample_texts.items(), 3, 85)
    assert sum(is_kept for *_, is_kept in expected) < len(set(sample_texts.values()))
    assert_same_rows(find_near_duplicates(spark, sample_folder), expected)


def test_chains_large_clusters_borderline_pairs_and_edge_cases_match_brute_force(
    spark, chance
):
    chain = [generate_random_text(chance, 200)]
    base_text = generate_random_text(chance, 100)
    numbers = [str(i) for i in range(102)]
    for _ in range(8):
        chain.append(replace_random_words(chance, chain[-1], 4))
    texts = [
        *chain,
        *(
            replace_random_words(chance, base_text, chance.randint(0, 4))
            for _ in range(250)
        ),
    ]
    texts += [" ".join(numbers), " ".join(numbers[:87]), " ".join(numbers[16:])]
    texts += ["ONE", "a b", "A\n\tb ", "É", "é", "x y z " * 2, "x y z " * 9]
    chance.shuffle(texts)
    rows = [*enumerate(texts), (None, base_text), *make_edge_case_rows()]
    assert_same_rows(
        near_duplicates(documents(spark, rows), 3, 0.85),
        reference_components(rows, 3, 85),
    )


def test_long_texts_with_shared_template_avoid_all_pairs_comparison(
    spark, chance, verified_pairs
):
    template = generate_random_text(chance, 6_000)
    texts = [f"{template} {generate_random_text(chance, 1_000)}" for _ in range(200)]
    texts += [replace_random_words(chance, text, 100) for text in texts[:10]]
    result_df = near_duplicates(documents(spark, [*enumerate(texts)]), 3, 0.85)
    assert_same_rows(
        result_df.select("doc_id", "component_id"),
        [(doc_id, doc_id % 200) for doc_id in range(210)],
    )
    num_pivot_pairs, num_cross_component_pairs = verified_pairs
    assert num_pivot_pairs < 5 * len(texts) and num_cross_component_pairs <= 10


def test_doc_id_with_two_texts_merges_both_components(spark, chance):
    text_a = generate_random_text(chance, 50)
    text_b = generate_random_text(chance, 50)
    docs_df = documents(spark, [(1, text_a), (5, text_a), (5, text_b), (9, text_b)])
    assert_same_rows(
        near_duplicates(docs_df).select("doc_id", "component_id"),
        [(1, 1), (5, 1), (5, 1), (9, 1)],
    )


def test_keeps_one_row_per_component_with_all_columns(spark_in_many_tasks, chance):
    text = generate_random_text(chance, 200)
    rows = [
        (3, text),
        (2, replace_random_words(chance, text, 2)),
        (4, text),
        (1, replace_random_words(chance, text, 20)),
        *make_edge_case_rows(),
    ]
    expected_df = documents(spark_in_many_tasks, [rows[1], *dict.fromkeys(rows[3:])])
    assert_same_rows(
        drop_near_duplicates(documents(spark_in_many_tasks, rows)), expected_df
    )


@pytest.mark.parametrize(
    "index",
    [HammingIndex(39), HammingIndex(9, chunk_errors=0), HammingIndex(47, 64, 2, 2)],
)
def test_signatures_within_max_distance_always_share_a_bucket(spark, index):
    """Cover the worst case, where all chunks but one have ``chunk_errors + 1`` mismatches."""
    chunks = np.array_split(np.arange(index.symbols), index.chunks)
    error_positions = [
        symbol for chunk in chunks for symbol in chunk[: index.chunk_errors + 1]
    ]
    assert len(error_positions) == index.max_distance + 1

    def make_signature_row(node, flipped_positions):
        words = (
            np.packbits(
                np.isin(np.arange(index.symbols), flipped_positions), bitorder="little"
            )
            .view("<i8")
            .tolist()
        )
        return node, *[
            word * (bit == node % index.bits)
            for bit in range(index.bits)
            for word in words
        ]

    rows = [make_signature_row(-1, []), make_signature_row(-2, error_positions)]
    rows += [
        make_signature_row(node, error_positions[:node] + error_positions[node + 1 :])
        for node in range(len(error_positions))
    ]
    signatures_df = make_df(
        spark, rows, ", ".join(f"{name} long" for name in ["node", *index.columns])
    )
    expected = [(node,) for node in range(-1, len(error_positions))]
    postings_df = index.postings(signatures_df)
    candidates_df = postings_df.join(
        postings_df.filter("node = -1"), "bucket", "left_semi"
    )
    assert_same_rows(candidates_df.select("node").distinct(), expected)
    neighbors_df = signatures_df.alias("a").join(
        signatures_df.filter("node = -1").alias("b"), index.is_close()
    )
    assert_same_rows(neighbors_df.select("a.node"), expected)


def test_signature_distances_match_assumed_distribution():
    rng = np.random.default_rng(1)
    index = HammingIndex.for_similarity(0.85)
    distances = []
    for _ in range(3_000):
        members = rng.integers(0, 2**64, 200, np.uint64)
        bit_planes = (index.sign(members[:185]) ^ index.sign(members[15:])).reshape(
            index.bits, -1
        )
        distances.append(
            np.unpackbits(np.bitwise_or.reduce(bit_planes).view(np.uint8)).sum()
        )
    assert (np.mean(distances), np.var(distances)) == pytest.approx(
        (128 * 0.15, 128 * 0.15 * 0.85), rel=0.08
    )
    assert max(distances) <= index.max_distance


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
