"""Fuzz tests for XML validation and CSV round trips. All input data is synthetic."""

import random
import struct
from datetime import datetime, timedelta

from stillwell.documents.queries import extract_points, validate_documents
from stillwell.storage.csv import read_csv, write_csv
from tests.support import brute_force as slow
from tests.support.awkward import write_table
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.frames import make_df
from tests.support.waterml import value, make_values_document

XML_MUTATION_FRAGMENTS = [
    *'<>&"/ \né\x01',
    "&#0;",
    "&amp;",
    "]]>",
    "<!-- -->",
    "<?note?>",
    "</values>",
]


def test_validation_of_mutated_xml_matches_strict_parser(spark, tmp_path):
    rng = random.Random(2)
    valid_xml = make_values_document(
        value("2024-01-01T00:15:00", "4.5", "-07:00"),
        value("2024-01-02", "7", "+01:00"),
    )
    declaration, body = valid_xml.replace(' xmlns="urn:example"', "").split("\n", 1)
    bodies = [body[:end] for end in range(0, len(body), 7)] + [
        body + fragment for fragment in XML_MUTATION_FRAGMENTS
    ]
    for _ in range(2_000):
        pos = rng.randrange(len(body))
        bodies.append(
            body[:pos]
            + rng.choice(["", *XML_MUTATION_FRAGMENTS])
            + body[pos + rng.choice([0, 0, 1, 3]) :]
        )
    responses = [
        (response_id, None, "values", "url", 200, declaration + text)
        for response_id, text in enumerate(bodies)
    ]
    write_table(tmp_path / "waterml_responses.parquet", "waterml_responses", responses)

    expected_docs = slow.documents(str(tmp_path), "values")
    verdicts = dict(
        to_tuples(
            validate_documents(spark, str(tmp_path)).select("response_id", "verdict")
        )
    )
    assert [
        (d.verdict, bodies[d.response_id])
        for d in expected_docs
        if verdicts[d.response_id] != d.verdict
    ] == []
    points_df = extract_points(spark, str(tmp_path)).select(
        "response_id", "ts", "value_text", "offset_text"
    )
    assert_same_rows(
        points_df,
        [
            (d.response_id, p.ts, p.text, p.offset_text)
            for d in expected_docs
            for p in d.points
        ],
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(2)

    def make_random_text():
        return rng.choice(
            [
                None,
                "".join(
                    rng.choices('a ,"\\\r\n\t#\0é\ufeff\u2028😀', k=rng.randrange(5))
                ),
            ]
        )

    def make_random_row():
        ts = datetime.min + timedelta(microseconds=rng.randrange(3 * 10**17))
        (number,) = struct.unpack("d", rng.randbytes(8))
        return (
            make_random_text(),
            ts,
            rng.choice([number, number, -0.0, float("-inf"), float("nan"), None]),
            make_random_text(),
        )

    rows = [make_random_row() for _ in range(3_000)]
    input_df = make_df(
        spark, rows, "first string, ts timestamp_ntz, value double, last string"
    )
    write_csv(input_df, str(tmp_path / "out"))
    actual_rows = to_tuples(
        read_csv(spark, str(tmp_path / "out"), input_df.schema, line_end="\n")
    )
    assert set(map(repr, actual_rows)) == set(map(repr, rows)) and len(
        actual_rows
    ) == len(rows)
