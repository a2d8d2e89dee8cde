"""Tests for the quality classifier, including evaluation on held-out documents."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from stillwell.llm.quality_classifier import (
    QualityTrainingConfig,
    train_ftrl,
    extract_text_features,
    train_quality_model,
)
from stillwell.llm.queries import (
    is_held_out,
    train_quality_classifier,
    read_table,
    score_quality,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_random_text
from tests.support.compare import assert_same_rows, read_table_rows, to_tuples
from tests.support.frames import make_df


def reference_pair_hash(first, second):
    """Hash a pair with SplitMix64 in pure Python, using the published increment and multipliers."""
    value = (first * 0x9E3779B97F4A7C15 + second) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_features(text):
    punctuation = re.escape(string.punctuation)
    words = re.findall(rf"[^{punctuation}\s]+", text, re.ASCII)
    words = [
        "same again" if word == previous else word
        for previous, word in pairwise([None, *words])
    ]
    term_hashes = [
        xxh3_64_intdigest(term.encode())
        for term in words + re.findall(f"[{punctuation}]+", text)
    ]
    term_hashes += [
        reference_pair_hash(*pair) for pair in pairwise(term_hashes[: len(words)])
    ]
    bucket_counts = Counter(term_hash >> 44 for term_hash in term_hashes)
    return {
        bucket: math.sqrt(count / len(term_hashes))
        for bucket, count in bucket_counts.items()
    } | {"bias": 0.2}


def reference_score(features, get_weight):
    return 1 / (
        1
        + math.exp(
            -sum(get_weight(bucket) * value for bucket, value in features.items())
        )
    )


def train_reference_model(examples, config):
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(bucket):
        denominator = (config.beta + math.sqrt(n[bucket])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[bucket]) <= config.l1
            else (math.copysign(config.l1, z[bucket]) - z[bucket]) / denominator
        )

    for features, label in examples:
        error = reference_score(features, get_weight) - label
        for bucket, value in features.items():
            gradient = error * value
            sigma = (
                math.sqrt(n[bucket] + gradient**2) - math.sqrt(n[bucket])
            ) / config.alpha
            z[bucket] += gradient - sigma * get_weight(bucket)
            n[bucket] += gradient**2
    return get_weight


def test_predicts_held_out_labels(spark, sample_folder, sample_texts):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(sample_folder, "labels")
    }
    rows = to_tuples(score_quality(spark, sample_folder))
    assert sorted(row[0] for row in rows) == sorted(sample_texts)
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == (crc32(str(doc_id).encode()) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    for label in (0, 1):
        is_correct = [
            predicted == label
            for doc_id, held_out, _, predicted in rows
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, sample_folder):
    docs, labels = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    assert np.array_equal(
        train_quality_classifier(docs, labels).weights,
        train_quality_classifier(docs.repartition(5), flipped_labels).weights,
    )


def test_ftrl_updates_match_per_coordinate_reference(chance):
    config = QualityTrainingConfig(hash_bits=4, l1=0.3)
    examples = [
        (
            *extract_text_features(generate_random_text(chance, 6).encode(), config),
            chance.randrange(2),
        )
        for _ in range(50)
    ]
    reference_examples = [
        (dict(zip(buckets.tolist(), values.tolist(), strict=True)), label)
        for buckets, values, label in examples
    ]
    get_weight = train_reference_model(reference_examples, config)
    assert train_ftrl(examples, config) == pytest.approx(
        [get_weight(bucket) for bucket in range(17)], abs=1e-5
    )


def test_query_matches_reference(spark, sample_folder):
    data_dir = str(Path(sample_folder).with_name("sf0.001"))
    config = QualityTrainingConfig()
    vectors = {
        row["doc_id"]: reference_features(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    train_ids = [
        doc_id
        for doc_id in labels.keys() & vectors.keys()
        if crc32(str(doc_id).encode()) % 5
    ]
    train_ids.sort(
        key=lambda doc_id: xxh64_intdigest(doc_id.to_bytes(8, "little"), seed=42)
        ^ (1 << 63)
    )
    get_weight = train_reference_model(
        [(vectors[doc_id], labels[doc_id]) for doc_id in train_ids] * config.epochs,
        config,
    )
    expected = {
        doc_id: reference_score(features, get_weight)
        for doc_id, features in vectors.items()
    }
    assert dict(
        to_tuples(score_quality(spark, data_dir).select("doc_id", "score"))
    ) == pytest.approx(expected, abs=1e-4)


def test_trains_on_edge_case_rows_and_scores_full_text(spark, chance):
    # The low-quality text is synthetic.
    rows = [
        (
            doc_id,
            generate_random_text(chance, 40).replace(
                " ", " " if doc_id % 2 else "$$$ "
            ),
        )
        for doc_id in range(100)
    ]
    rows += [
        (
            100,
            generate_random_text(chance, 500)
            + " "
            + generate_random_text(chance, 20_000).replace(" ", "$$$ "),
        ),
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    labels += [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (5_000, 0),
        (9_000, 0),
        (9_100, 1),
        (9_100, 0),
    ]
    docs = documents(spark, rows)
    model = train_quality_model(
        docs,
        make_df(spark, labels, "doc_id long, label int"),
        QualityTrainingConfig(max_examples=60),
    )

    scored_df = model.score(docs)
    assert_same_rows(scored_df.select("doc.*"), docs)
    scores = dict(to_tuples(scored_df.select("doc.doc_id", "score")))
    assert scores[9_000] == scores[9_001] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert_same_rows(
        model.keep_good(docs.filter("doc_id <= 100"), 0.5),
        docs.filter("doc_id < 100 AND doc_id % 2 = 1"),
    )


def test_untrained_model_scores_one_half(spark):
    model = train_quality_model(
        documents(spark, []), make_df(spark, [], "doc_id long, label int")
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "any text")])).first().score == 0.5
