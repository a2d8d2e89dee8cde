"""Tests for secret detection and redaction. All credentials are fake."""

import re
from hashlib import sha256
from pathlib import Path

from stillwell.llm.queries import scan_secrets
from stillwell.llm.secret_scan import (
    MAX_PAIR_DISTANCE,
    WEAK_PATTERNS,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import assert_same_rows, read_table_rows, to_tuples

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUp0+" * 5
HEX = "0123abcd" * 3
STRONG_SECRET_RULES = [
    (
        "assign",
        True,
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", False, r"(AKIA[A-Z0-9]+)", 20),
    ("hex", True, r"([0-9a-f]+)", 24),
]


def reference_secret_spans(text):
    """Return (start, value_start, end, kind, is_weak) for each finding by checking every pair of matches."""
    candidates = [
        (match.start(), *match.span(1), kind, False, is_secret)
        for kind, is_secret, pattern, min_length in STRONG_SECRET_RULES
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ] + [
        (match.start(), *match.span(1), rule.kind, True, rule.role == "secret")
        for rule in WEAK_PATTERNS
        for match in re.finditer(f"{rule.lead}({rule.value})", text, re.ASCII)
        if re.search(rule.condition, match[1])
    ]

    def is_credential_pair(span, other):
        gap_start = min(span[2], other[2])
        gap_end = max(span[1], other[1])
        return (
            span[5] != other[5]
            and 0 <= gap_end - gap_start <= MAX_PAIR_DISTANCE
            and not re.search(r"\n[ \t\r]*\n", text[gap_start:gap_end])
        )

    findings = [
        span[:5]
        for span in candidates
        if not span[4] or any(is_credential_pair(span, other) for other in candidates)
    ]
    return sorted(findings, key=lambda span: span[0])


def collect_secret_spans(docs):
    return [
        (doc_id, [tuple(span.values()) for span in spans])
        for doc_id, spans in to_tuples(find_secrets(docs))
    ]


def test_query_matches_reference(spark, sample_folder):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind, _ in spans)

    data_dir = str(Path(sample_folder).with_name("sf0.1"))
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        spans = reference_secret_spans(row["text"])
        counts = [
            sum(span[3] == kind for span in spans) for kind, *_ in STRONG_SECRET_RULES
        ]
        digest = sha256(
            format_spans(span for span in spans if not span[4]).encode()
        ).hexdigest()
        expected.append((row["doc_id"], *counts, digest, format_spans(spans)))
    assert any(spans for *_, spans in expected)
    assert_same_rows(scan_secrets(spark, data_dir), expected)


def test_weak_match_requires_nearby_counterpart_in_same_paragraph(spark):
    cases = {
        f"{ACCESS_ID} and {RANDOM_KEY}": ["access", "random"],
        f"{ACCESS_ID}\n \n{RANDOM_KEY}": ["access"],
        f"{ACCESS_ID}{' ' * MAX_PAIR_DISTANCE}{RANDOM_KEY}": ["access", "random"],
        f"{ACCESS_ID} {' ' * MAX_PAIR_DISTANCE}{RANDOM_KEY}": ["access"],
        "Server=db.example:1433;\nUser_Id=ada;Pwd=x1": ["host", "user", "pass"],
        "user: ada at https://db.example": [],
        f"password=abc {RANDOM_KEY}": [],
        "password=abc for https://db.example/": ["short", "url"],
        "db://ada:made-up@db.example": ["login", "url"],
    }
    spans_by_id = dict(collect_secret_spans(documents(spark, list(enumerate(cases)))))
    assert [
        [span[3] for span in spans_by_id[doc_id]] for doc_id in range(len(cases))
    ] == list(cases.values())


def test_random_and_edge_case_texts_match_reference(spark_in_many_tasks, chance):
    fragments = [
        ACCESS_ID,
        "AKIA",
        RANDOM_KEY,
        HEX,
        "abc",
        "TOKEN",
        "apikey",
        "ſecret",
        "pwd",
        "user",
        "host",
        "://",
        "@",
    ]
    fragments += ["=", "=", " : ", '"', " ", " ", "😀", "\n", "\n\n", "é" * 150]
    rows = [(i % 290, "".join(chance.choices(fragments, k=60))) for i in range(300)]
    rows += [rows[0], (None, HEX), *make_edge_case_rows()]
    expected = [(doc_id, reference_secret_spans(text or "")) for doc_id, text in rows]
    assert_same_rows(
        collect_secret_spans(documents(spark_in_many_tasks, rows)), expected
    )


def test_redaction_replaces_only_secret_spans(spark):
    cases = [
        (f'﻿😀 token="{HEX}-x" é {HEX}﻿', '﻿😀 token="[SECRET]" é [SECRET]﻿'),
        (ACCESS_ID, "[SECRET]"),
        ("é user=a pwd=b " * 10_000, "é user=[SECRET] pwd=[SECRET] " * 10_000),
    ] * 2
    rows, expected = (
        [*zip([1, 2, None] * 2, texts, strict=True), *make_edge_case_rows()]
        for texts in zip(*cases)
    )
    assert_same_rows(redact_secrets(documents(spark, rows)), documents(spark, expected))


def test_redaction_preserves_prose_and_masks_entire_password(spark):
    prose = "The compass: north, see https://maps.example.org/a"
    cases = {
        prose: prose,
        "password=Tr0ub4dor&3xyz! and so on": "password=[SECRET] and so on",
        "password=ab&3xyz!": "password=[SECRET]",
        "secret = 'made up, \"long\"' here": "secret = '[SECRET]' here",
        'token=made-up!password: "made-up-too"': 'token=[SECRET]password: "[SECRET]"',
        "dbUser=ada db_pass=x#1": "dbUser=[SECRET] db_pass=[SECRET]",
    }
    redacted_df = redact_secrets(documents(spark, [*enumerate(cases)]))
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_empty_input(spark):
    assert (
        find_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )
