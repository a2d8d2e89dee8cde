"""Tests for rule-based quality metrics and host-level filtering."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from stillwell.llm.quality_rules import apply_quality_rules, fit_beta_prior
from stillwell.llm.queries import check_quality_rules
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    run_corpus_sql,
)
from tests.support.compare import assert_same_rows, assert_same_table
from tests.support.frames import make_df


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_query_matches_reference_sql(spark, sample_folder):
    result = check_quality_rules(spark, sample_folder).toArrow()
    assert_same_table(result, run_corpus_sql("rule_verdicts", sample_folder))
    assert all(row["kept"] != row["base_failed"] for row in result.to_pylist())


def test_edge_case_and_boundary_texts_match_reference(spark, chance):
    repeated_phrase = generate_random_text(chance, 9)
    texts = [
        "x " * 8,
        "x " * 9,
        "a b " * 20_000,
        "<#>\n<#>\n \n \n<#>\r",
        generate_random_text(chance, 19),
        generate_random_text(chance, 20),
    ]
    texts += [
        f"{repeated_phrase} {generate_random_text(chance, filler_length)}\n{repeated_phrase}"
        for filler_length in (41, 42)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = apply_quality_rules(documents(spark, rows), col("source"))
    expected_metrics = [(doc_id, None, *counted(text or "")) for doc_id, text in rows]
    assert_same_rows(
        result_df, [(*row, None, False, not row[-1]) for row in expected_metrics]
    )


def test_rejects_spam_host_but_not_host_with_small_sample(spark_in_many_tasks, chance):
    host_stats = {f"host{i}": (40, 2 + i % 4) for i in range(60)} | {
        "spam": (200, 160),
        "unlucky": (3, 2),
    }
    valid_text = generate_random_text(chance, 30)
    rows = [
        (1, "" if i < num_failed else valid_text, host)
        for host, (num_docs, num_failed) in host_stats.items()
        for i in range(num_docs)
    ]
    result_df = apply_quality_rules(documents(spark_in_many_tasks, rows), col("source"))
    expected_counts = [
        (host, 0 if host == "spam" else num_docs - num_failed)
        for host, (num_docs, num_failed) in host_stats.items()
    ]
    assert_same_rows(result_df.groupBy("host").agg(count_if("kept")), expected_counts)

    doc_counts, failure_counts = np.array(list(host_stats.values())).T
    prior_mean = np.mean(failure_counts / doc_counts)
    sampling_noise = np.mean(1 / doc_counts)
    prior_weight = (1 - sampling_noise) / (
        np.var(failure_counts / doc_counts) / (prior_mean * (1 - prior_mean))
        - sampling_noise
    ) - 1
    expected_rates = zip(
        host_stats,
        (
            (failure_counts + prior_mean * prior_weight) / (doc_counts + prior_weight)
        ).tolist(),
        strict=True,
    )
    assert_same_rows(
        result_df.select("host", "host_failure_rate").distinct(), expected_rates
    )


def test_recovers_beta_prior_from_host_counts(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 5_000)
    rows = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(3, 12, 5_000)).tolist(),
        strict=True,
    )
    prior = fit_beta_prior(
        make_df(spark, list(rows), "documents long, failures long"), 1_000
    )
    assert prior == pytest.approx((0.2, 15), rel=0.1)


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, []), col("source")).isEmpty()
