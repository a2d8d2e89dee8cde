"""Tests for sort-based exact deduplication."""

from collections import defaultdict
from functools import partial
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, lower

from stillwell.llm.batches import map_tasks
from stillwell.llm.exact_dedup import exact_duplicates
from stillwell.llm.queries import find_exact_duplicates
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    run_corpus_sql,
)
from tests.support.compare import assert_same_rows, assert_same_table


def reference_exact_dedup(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, doc_ids in ids_by_text.items():
        canonical_id = select_id(set(doc_ids) - {None}, default=None)
        for i, doc_id in enumerate(doc_ids):
            yield doc_id, canonical_id, len(doc_ids), i == doc_ids.index(
                canonical_id
            ), sha256(text.encode()).hexdigest()


def test_query_matches_brute_force(spark, sample_folder, sample_texts):
    assert_same_rows(
        find_exact_duplicates(spark, sample_folder),
        reference_exact_dedup(sample_texts.items(), max),
    )


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_corpus_sql("identical_texts", sample_folder)
    assert_same_table(find_exact_duplicates(spark, sample_folder).toArrow(), expected)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_merges_groups_across_range_partitions(
    spark_in_many_tasks, chance, keep, choose
):
    prefix = generate_random_text(chance, 20)
    texts = [
        prefix + suffix for suffix in ["", " ", "a", "A"] + [str(i) for i in range(100)]
    ]
    rows = [
        *enumerate(chance.choices(texts, [150, 1, 60, 1] + [1] * 100, k=900)),
        (None, prefix),
        *make_edge_case_rows(),
    ]
    assert_same_rows(
        exact_duplicates(documents(spark_in_many_tasks, rows), keep=keep),
        reference_exact_dedup(rows, choose),
    )


def test_hash_collisions_do_not_merge_distinct_texts(
    spark_in_many_tasks, chance, monkeypatch
):
    monkeypatch.setattr(
        "stillwell.llm.exact_dedup._spread", lambda content: length(content) * 0
    )
    rows = [(doc_id, "x" * 40 + chance.choice("abcde")) for doc_id in range(300)]
    assert_same_rows(
        exact_duplicates(documents(spark_in_many_tasks, rows)),
        reference_exact_dedup(rows, min),
    )


@pytest.mark.parametrize("slice_bytes", [1, 1_000])
def test_duplicate_runs_continue_across_batch_boundaries(
    spark_in_many_tasks, chance, monkeypatch, slice_bytes
):
    monkeypatch.setattr(
        "stillwell.llm.exact_dedup.map_tasks",
        partial(map_tasks, slice_bytes=slice_bytes),
    )
    monkeypatch.setattr("stillwell.llm.exact_dedup._spread", length)
    rows = [
        (doc_id, "x" * chance.randrange(40, 60) + chance.choice("aab"))
        for doc_id in range(400)
    ]
    rows += [(None, "x" * 45 + "a"), (None, "y"), (None, "y")]
    assert_same_rows(
        exact_duplicates(documents(spark_in_many_tasks, rows)),
        reference_exact_dedup(rows, min),
    )


def test_normalizes_text_before_comparing(spark):
    result_df = exact_duplicates(
        documents(spark, [(2, "Ab"), (1, "aB"), (3, "b")]), normalize=lower
    )
    assert_same_rows(
        result_df, reference_exact_dedup([(2, "ab"), (1, "ab"), (3, "b")], min)
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()
