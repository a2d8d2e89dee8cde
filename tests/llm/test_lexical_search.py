"""Tests for BM25 search against a brute-force reference that scores every document for every query."""

import math
import re
from collections import Counter

import numpy as np

from stillwell.llm import lexical_search
from stillwell.llm.lexical_search import Bm25Config, search_bm25
from stillwell.llm.queries import search_benchmark
from stillwell.llm.ranking import TopKAccumulator
from stillwell.llm.term_tree import TermTree
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_random_text,
    run_corpus_sql,
)
from tests.support.compare import assert_same_rows, assert_same_table


def terms(text):
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_ranking(rows, queries, top_k=20):
    docs = [
        (doc_id, term_freqs) for doc_id, text in rows if (term_freqs := terms(text))
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def bm25_score(query_terms, term_freqs):
        length_norm = 75 + 25 * term_freqs.total() * len(docs) // total_terms
        matched_terms = (
            (term, term_freqs[term]) for term in query_terms.keys() & term_freqs.keys()
        )
        return sum(
            query_terms[term]
            * idf[term]
            * (10**9 * tf // (1000 * tf + 12 * length_norm))
            for term, tf in matched_terms
        )

    for item_id, text in set(queries):
        query_terms = terms(text)
        ranked = sorted(
            (-bm25_score(query_terms, term_freqs), doc_id)
            for doc_id, term_freqs in docs
            if doc_id is not None
        )
        yield from (
            (item_id, rank, doc_id, -negated_score)
            for rank, (negated_score, doc_id) in enumerate(ranked[:top_k], 1)
            if negated_score
        )


def search(spark, rows, queries):
    return search_bm25(
        documents(spark, rows),
        documents(spark, queries).withColumnRenamed("doc_id", "item_id"),
    )


def test_query_matches_reference_sql(spark, sample_folder):
    assert_same_table(
        search_benchmark(spark, sample_folder).toArrow(),
        run_corpus_sql("best_matches", sample_folder),
    )


def test_ties_duplicates_and_edge_cases_match_brute_force_across_query_blocks(
    spark_in_many_tasks, chance, monkeypatch
):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 100_000)
    duplicate_text = generate_random_text(chance, 40)
    texts = [
        generate_random_text(chance, chance.randint(1, 80)) for _ in range(900)
    ] + [duplicate_text] * 400
    texts += [replace_random_words(chance, duplicate_text, 2) for _ in range(200)] + [
        "A-B_c9 É é\x7fx"
    ]
    chance.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    query_texts = [
        *(generate_random_text(chance, 8) for _ in range(15)),
        duplicate_text,
        "a b C9",
        "É",
        "ONE one",
        "nowhere",
        "...",
        "",
        None,
    ]
    queries = [
        *enumerate(query_texts),
        (0, query_texts[0]),
        (0, "ba"),
        (None, "ba de"),
        *make_edge_case_rows()[4:7],
    ]
    assert_same_rows(
        search(spark_in_many_tasks, rows, queries), reference_ranking(rows, queries)
    )


def test_score_bounds_prune_unrelated_subtrees():
    rng, num_docs = np.random.default_rng(1), 4_000
    paths = np.stack(
        [
            np.zeros(num_docs, int),
            1 + np.arange(num_docs) % 20,
            21 + rng.integers(0, 50, num_docs),
        ],
        axis=1,
    )
    term_freqs = rng.integers(1, 4, paths.shape)
    length_norms = rng.integers(80, 120, num_docs)
    tree = TermTree(
        np.arange(num_docs),
        length_norms,
        np.full(num_docs, 3),
        paths.ravel(),
        term_freqs.ravel(),
    )
    top_k = TopKAccumulator(np.ones(1), 5)
    assert (
        tree.search(
            np.array([[0, 0], [0, 1], [1, 3_000]]), Bm25Config().saturation, top_k
        )
        <= num_docs / 20
    )

    scores = (
        Bm25Config().saturation(term_freqs, length_norms[:, None])
        * np.select([paths == 0, paths == 1], [1, 3_000])
    ).sum(axis=1)
    assert top_k.settle()[2].tolist() == np.argsort(-scores, kind="stable")[:5].tolist()


def test_empty_input_or_text_without_terms_returns_no_rows(spark):
    for rows, queries in [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, "a")], [(1, "?")]),
        ([(1, "?")], [(1, "a")]),
    ]:
        result_df = search(spark, rows, queries)
        assert (
            result_df.columns == ["item_id", "rank", "doc_id", "score"]
            and result_df.isEmpty()
        )
