"""Tests that parsing documents in fragments matches whole-document parsing. The malformed documents are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from stillwell.cli import main
from stillwell.documents import histories
from stillwell.documents.series import explode_document_points, parse_documents
from stillwell.plans.histories import load_histories
from stillwell.points.store import PointStore
from stillwell.reports import Reports
from stillwell.schemas import RESPONSES_SCHEMA
from stillwell.storage.scratch import new_scratch_path
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.frames import make_df, count_scanned_rows
from tests.support.passes import recorded_passes
from tests.support.waterml import make_feed_document, value

START = datetime(2024, 3, 9)


def readings(count, start=0):
    timestamps = (START + timedelta(hours=i) for i in range(start, start + count))
    return [
        value(f"{ts.isoformat()}.000-07:00", str(i))
        for i, ts in enumerate(timestamps, start)
    ]


def make_edge_case_documents():
    valid_doc = make_feed_document(*readings(6))
    extra_values = "".join(readings(3, 50)).replace("value", "ns1:value")
    time_attr = 'dateTime="2024-01-01"'
    texts = ["", " ", "&#49;", "&lt;1", "&no;", "\x01", "é", "😀", "1\r\n"]
    attributes = [
        f"{time_attr} {time_attr}",
        f"q='a' {time_attr} q='b'",
        f"q='é &amp;'\n{time_attr} ",
        f"{time_attr}q='a'",
        "q='a'",
    ]
    attributes += [
        f"dateTime = '{text}'"
        for text in ("2024-01-01", "2024-02-30", "", "&#50;024-01-01")
    ]
    snippets = [
        f"<!-- {extra_values} -->",
        f"<![CDATA[{extra_values}]]>",
        f"<?note {extra_values}?>",
        f"<ns1:group>{extra_values}</ns1:group>",
        f"<![CDATA[value><ns1:value {time_attr}>]]></ns1:value>",
        f"<!-- value><ns1:value {time_attr}>--</ns1:value> -->",
        f"</ns1:values><ns1:values>{extra_values}",
        f"<value {time_attr}>1</value><other:value {time_attr}>2</other:value>",
        f"<value {time_attr}>1</ns1:value>",
        f"<ns1:value {time_attr}/>",
        "value>value>",
        *[f"<ns1:value {time_attr}>{text}</ns1:value>" for text in texts],
        *[f"<ns1:value {attrs}>1</ns1:value>" for attrs in attributes],
    ]
    head, separator, tail = valid_doc.rpartition("<ns1:value ")
    return [head + snippet + separator + tail for snippet in snippets] + [
        valid_doc + extra_values,
        valid_doc + "value>",
        extra_values + valid_doc,
        head,
    ]


def make_corrupted_documents():
    rng = random.Random(2)
    valid_doc = make_feed_document(*readings(12))
    for _ in range(300):
        offset = rng.randrange(len(valid_doc))
        replacement = rng.choice(["", "<", ">", "&", '"', "x", " ", "-"])
        yield valid_doc[:offset] + replacement + valid_doc[offset + rng.randint(0, 3) :]


@pytest.fixture
def spark_with_tiny_splits(spark, monkeypatch):
    monkeypatch.setattr(histories, "LOT_BITS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_fragment_parsing_matches_whole_document_parsing(
    spark_with_tiny_splits, awkward_folder, tmp_path
):
    spark = spark_with_tiny_splits
    many_readings = readings(500)
    bodies = [
        row["body"]
        for row in read_table_rows(awkward_folder, "waterml_responses")
        if row["body"]
    ]
    bodies += [
        *make_edge_case_documents(),
        *make_corrupted_documents(),
        make_feed_document(*many_readings, *reversed(many_readings)),
    ]
    bodies += [
        make_feed_document(*many_readings)[:-1],
        make_feed_document(*many_readings, value("2024-02-30", "1"), *many_readings),
    ]
    responses = [
        (i, None, "feed", f"a+b %{i}.xml", 200, body) for i, body in enumerate(bodies)
    ]
    for _, _, _, name, _, body in responses:
        (tmp_path / name).write_bytes(body.encode())

    reference_df = parse_documents(make_df(spark, responses, RESPONSES_SCHEMA))
    actual = histories.read_histories(spark, str(tmp_path))
    assert_same_rows(actual.verdicts, reference_df.select("url", "verdict"))
    position = row_number().over(Window.partitionBy("file").orderBy("place"))
    expected = explode_document_points(reference_df, "url").select(
        "url", "position", "ts", "value", "utc_offset"
    )
    assert_same_rows(
        actual.points.select("file", position, "ts", "value", "utc_offset"), expected
    )


def test_small_files_share_partitions_and_parse_like_large_files(
    spark, awkward_folder, tmp_path
):
    valid_doc = make_feed_document(*readings(5)).encode()
    texts = [
        row["body"]
        for row in read_table_rows(awkward_folder, "waterml_responses")
        if row["body"]
    ]
    bodies = [
        text.encode()
        for text in (*texts, *make_edge_case_documents(), *make_corrupted_documents())
    ]
    bodies += [
        b"",
        b"\xef\xbb\xbf" + valid_doc,
        valid_doc.replace(b">3<", b">\xff<"),
        make_feed_document(*readings(2_000)).encode(),
    ]
    for i, body in enumerate(bodies):
        (tmp_path / f"a+b [c] {{d,e}} %{i}.xml").write_bytes(body)

    mixed_session = spark.newSession()
    large_file_session = spark.newSession()
    mixed_session.conf.set("spark.sql.files.openCostInBytes", "100000")
    mixed_session.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    large_file_session.conf.set("spark.sql.files.openCostInBytes", "0")
    num_partitions = histories._parse_fragments(
        mixed_session, str(tmp_path)
    ).rdd.getNumPartitions()
    assert num_partitions <= 4 * spark.sparkContext.defaultParallelism + 2

    def normalize_positions(points_df):
        return points_df.withColumn(
            "place", row_number().over(Window.partitionBy("file").orderBy("place"))
        )

    actual, expected = (
        histories.read_histories(session, str(tmp_path))
        for session in (mixed_session, large_file_session)
    )
    assert_same_rows(actual.verdicts, expected.verdicts)
    assert_same_rows(
        normalize_positions(actual.points), normalize_positions(expected.points)
    )


def test_duplicate_points_are_resolved_by_greatest_file_name(spark, tmp_path):
    (tmp_path / "a.xml").write_text(
        make_feed_document(value("2024-03-10", "1"), value("2024-03-09", "2"))
    )
    (tmp_path / "b.xml").write_text(make_feed_document(value("2024-03-09", "3")))
    (tmp_path / "list.csv").write_text(
        "file,series_id\nb.xml,both\na.xml,both\na.xml,one\n"
    )
    points_df = load_histories(
        spark,
        str(tmp_path),
        f"{tmp_path}/list.csv",
        new_scratch_path(spark, "store"),
        Reports(spark),
    )
    next_day = START + timedelta(days=1)
    expected = [
        ("both", START, 3.0),
        ("both", next_day, 1.0),
        ("one", START, 2.0),
        ("one", next_day, 1.0),
    ]
    assert_same_rows(points_df.drop("utc_offset"), expected)


def test_skeleton_of_large_document_is_small(spark, tmp_path):
    (tmp_path / "long.xml").write_text(make_feed_document(*readings(30_000)))
    (skeleton,) = histories._build_document_skeletons(
        histories._parse_fragments(spark, str(tmp_path)), "marker"
    ).collect()
    assert len(skeleton.body) < 1_000


def test_loads_listed_files_and_reports_rejected_and_unlisted_files(spark, tmp_path):
    valid_doc = make_feed_document(
        value("2024-03-09", "1"), value("2024-03-09", "2"), value("2024-03-09", "Ice")
    )
    files = {
        "a.xml": valid_doc,
        "cut.xml": valid_doc[:-3],
        "stray.xml": valid_doc,
        "dry.xml": make_feed_document(),
    }
    (tmp_path / "files").mkdir()
    for name, body in files.items():
        (tmp_path / "files" / name).write_text(body)
    (tmp_path / "list.csv").write_text(
        "file,series_id\na.xml,a\ncut.xml,b\nabsent.xml,c\ndry.xml,d\n"
    )

    path_options = {
        "folder": "files",
        "file-list": "list.csv",
        "store": "store",
        "reports": "reports",
    }
    main(
        [
            "load-history",
            *[f"--{option}={tmp_path / name}" for option, name in path_options.items()],
        ]
    )
    assert_same_rows(
        PointStore(spark, f"{tmp_path}/store").read(), [("a", START, 2.0, None)]
    )
    rejected_df, unlisted_df = (
        spark.read.parquet(f"{tmp_path}/reports/*/{name}_files")
        for name in ("rejected", "unlisted")
    )
    assert_same_rows(
        rejected_df, [("cut.xml", "b", "malformed"), ("absent.xml", "c", "empty")]
    )
    assert_same_rows(unlisted_df, [("stray.xml", "ok")])


def test_fragments_are_rescanned_only_for_invalid_timestamps_and_points(
    spark_as_if_huge, tmp_path
):
    spark = spark_as_if_huge
    (tmp_path / "a.xml").write_text(make_feed_document(*readings(50)))
    (tmp_path / "list.csv").write_text("file,series_id\na.xml,a\n")
    with recorded_passes() as scanned_paths:
        points_df = load_histories(
            spark,
            str(tmp_path),
            f"{tmp_path}/list.csv",
            new_scratch_path(spark, "s"),
            Reports(spark),
        )
    assert points_df.count() == 50

    materialized = [
        (spark.read.parquet(path), scan_count)
        for path, scan_count in Counter(scanned_paths).items()
        if "/rows-" in path
    ]
    ((fragments_df, scan_count),) = [
        (df, scan_count)
        for df, scan_count in materialized
        if "file_bytes" in df.columns
    ]
    # The first scan builds the document skeletons.
    assert scan_count == 3
    assert count_scanned_rows(fragments_df.filter("is_untimed")) == 0
