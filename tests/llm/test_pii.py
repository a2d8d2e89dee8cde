"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

from stillwell.llm.boosting import TrainingExamples, train_boosted_trees
from stillwell.llm.pii import train_pii_model
from stillwell.llm.pii_examples import generate_synthetic_examples
from stillwell.llm.queries import find_personal_data
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import assert_same_rows, read_table_rows, to_tuples
from tests.support.frames import make_df, get_physical_plan

CARD = "4111111111111111"
OTHER_CARD = "5500 0000 0000 0004"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_strict_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


def test_query_matches_reference_and_does_not_flag_clean_documents(
    spark, sample_folder
):
    data_dir = str(Path(sample_folder).with_name("sf0.1"))
    result_df = find_personal_data(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    results_by_id = {doc_id: rest for doc_id, *rest in to_tuples(result_df)}
    for row in read_table_rows(data_dir, "documents"):
        spans, (*counts, digest, reported_spans) = find_strict_pii_spans(
            row["text"]
        ), results_by_id.pop(row["doc_id"])
        labels = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in STRICT_PII_RULES
        ]
        assert digest == sha256(",".join(labels).encode()).hexdigest()
        assert [
            label for label in reported_spans.split(",") if label in labels
        ] == labels
        assert not reported_spans or re.search(r"@|\d{4}|\d+(\.\d+){3}", row["text"])
    assert not results_by_id


def test_strict_spans_match_reference_on_random_and_edge_case_texts(
    spark, model, chance
):
    fragments = [
        CARD,
        OTHER_CARD,
        "a@b.c",
        "_x",
        "@",
        ".",
        ".",
        "1",
        "0",
        "255",
        "256",
        "007.1",
    ]
    fragments += ["+1", "-", " ", "(2)", "😀", "\n"]
    rows = [(i % 290, "".join(chance.choices(fragments, k=40))) for i in range(300)]
    rows += [rows[0], (None, CARD), *make_edge_case_rows()]
    strict_spans = [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["proven"]
            ],
        )
        for doc_id, spans in to_tuples(model.find(documents(spark, rows)))
    ]
    assert_same_rows(
        strict_spans, [(doc_id, find_strict_pii_spans(text)) for doc_id, text in rows]
    )


def test_classifies_unseen_sentences_by_format_and_context(spark, model):
    pii_by_template = {
        "You can call her on {} after six.": "5550142368",
        "The office ({}) is closed.": "212-555-0187",
        "Ring {} today": "(415) 555-0132",
        "Tél. : {}": "01 99 00 12 34",
        "Paid with {} yesterday.": "3782 822463 10005",
        "My card is {}, I think.": "4111 1111 1111 1112",
        "Questions go to {}.": "jo.doe [at] example [dot] org",
        "Schreib an {} bitte": "jürgen@example.de",
        "It came from {} at night.": "2001:db8:85a3::8a2e:370:7334",
        "Seen at {} twice": "192[.]0[.]2[.]17",
    }
    clean_texts = [
        "Your order 5550142368 has shipped.",
        "Part no. 212-555-0187 is out of stock.",
        "The file has 5550142368 rows.",
        "Call us on 2024-03-10 at 12:30:45.",
        "It cost 12 345 678 EUR in 1998-2004.",
        "ISBN 978-3-16-148410-0, version 10.0.19041.1288.",
        "See the note [3] and meet at noon.",
        "Its adapter is 00:1a:2b:3c:4d:5e at 48.858370.",
    ]
    texts = [
        template.format(value) for template, value in pii_by_template.items()
    ] + clean_texts
    expected = [template.format("[PII]") for template in pii_by_template] + clean_texts
    assert_same_rows(
        model.redact(documents(spark, [*enumerate(texts)])).select("doc_id", "text"),
        enumerate(expected),
    )


def test_redacts_adjacent_values(spark, model):
    texts = [
        f"a {CARD} {OTHER_CARD} b",
        f"a 192.0.2.173 {CARD} b",
        f"a +1 (212) 555-0187 {CARD} b",
    ]
    assert_same_rows(
        model.redact(documents(spark, [*enumerate(texts)])).select("text"),
        [("a [PII] [PII] b",)] * 3,
    )


def test_redaction_preserves_edge_case_rows_and_columns(spark, model):
    rows, expected = (
        [(1, f"﻿😀 {value} é " * 2_000), *make_edge_case_rows()]
        for value in ("a@example.org", "[PII]")
    )
    assert_same_rows(model.redact(documents(spark, rows)), documents(spark, expected))
    assert (
        model.redact(documents(spark, [])).isEmpty()
        and model.find(documents(spark, [])).isEmpty()
    )


def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(spark, model):
    texts = [unit * 200_000 for unit in ("1", "1 ", "0.", "a:", "é", "+1", "a at ")] + [
        "a@b" + ".c" * 200_000
    ]
    spans_by_id = dict(
        to_tuples(
            model.find(
                documents(
                    spark, [(doc_id, f"(@ {text}") for doc_id, text in enumerate(texts)]
                )
            )
        )
    )
    assert [(span["start"], span["end"]) for span in spans_by_id[7]] == [(3, 400_006)]


def test_untrained_model_reports_only_strict_spans(spark):
    untrained_model = train_pii_model(generate_synthetic_examples(spark, 0))
    redacted_df = untrained_model.redact(
        documents(spark, [(1, f"call 212-555-0187, {CARD}")])
    )
    assert_same_rows(redacted_df.select("text"), [("call 212-555-0187, [PII]",)])


def test_boosted_trees_learn_interaction_are_calibrated_and_match_sql(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (9_000, 4))
    true_probabilities = np.where(
        (features[:, 0] > 1) ^ (features[:, 1] > 3), 0.95, 0.2
    )
    examples = TrainingExamples(
        features,
        (rng.random(len(true_probabilities)) < true_probabilities).astype(int),
        np.ones(len(true_probabilities)),
    )
    train_set, validation_set, test_set = (
        examples[np.arange(len(true_probabilities)) % 3 == fold] for fold in range(3)
    )
    ensemble = train_boosted_trees(train_set).calibrated(validation_set)

    probabilities = ensemble.probabilities(test_set.features)
    assert np.abs(probabilities - true_probabilities[2::3]).mean() < 0.07
    predicted_positive = probabilities > ensemble.threshold(
        validation_set, precision=0.9
    )
    assert test_set.labels[predicted_positive].mean() == pytest.approx(0.9, abs=0.03)
    features_df = make_df(
        spark,
        [(row,) for row in test_set.features[:50].tolist()],
        "features array<int>",
    )
    assert [
        row[0] for row in to_tuples(features_df.selectExpr(ensemble.sql("features")))
    ] == pytest.approx(probabilities[:50])
