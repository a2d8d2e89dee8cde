"""Tests for longest-processing-time (LPT) sharding."""

from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql.functions import col

from stillwell.llm.queries import shard_documents
from stillwell.llm.sharding import (
    assign_shards,
    same_text,
    schedule_sizes,
    stored_size,
    write_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import assert_same_rows, to_tuples


def reference_shard_loads(sizes, num_shards):
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_valid_shard_assignment(assignments, num_shards):
    """Assert that (text, shard, slot) rows have no split groups, contiguous slots and the same loads as sequential LPT."""
    group_sizes = Counter()
    shard_by_text = {}
    slots_by_shard = defaultdict(list)
    loads = [0] * num_shards
    for text, shard, slot in assignments:
        text = text or ""
        assert shard_by_text.setdefault(text, shard) == shard
        group_sizes[text] += len(text.encode()) + 8
        loads[shard] += len(text.encode()) + 8
        slots_by_shard[shard].append(slot)
    assert loads == reference_shard_loads(group_sizes.values(), num_shards)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_balances_shards_by_byte_size(spark, sample_folder, sample_texts):
    result = shard_documents(spark, sample_folder).toArrow()
    contents = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(content) + 8, crc32(content), "bytes", None)
        for doc_id, content in contents.items()
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)
    assert_valid_shard_assignment(
        [
            (sample_texts[row["doc_id"]], row["shard"], row["slot"])
            for row in result.to_pylist()
        ],
        24,
    )


def test_batch_scheduling_of_equal_size_groups_matches_sequential_lpt(chance):
    for num_shards in (1, 2, 7) * 10:
        sizes = sorted(
            chance.sample([0, 1, 2, 3, 10, 11, 500, 90_000], 5), reverse=True
        )
        histogram = [(size, chance.choice([1, 3, 700])) for size in sizes]
        schedule = list(schedule_sizes(histogram, num_shards))
        assert [
            (size, group_counts.total()) for size, group_counts in schedule
        ] == histogram
        loads = [
            sum(size * group_counts[shard] for size, group_counts in schedule)
            for shard in range(num_shards)
        ]
        assert loads == reference_shard_loads(
            Counter(dict(histogram)).elements(), num_shards
        )


def test_write_preserves_edge_case_rows_and_does_not_split_skewed_group(
    spark_in_many_tasks, chance, tmp_path
):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else str(chance.randrange(400)))
        for doc_id in range(900)
    ] + make_edge_case_rows()
    docs = documents(spark_in_many_tasks, rows)
    write_shards(docs, 5, str(tmp_path / "shards"))
    written_df = spark_in_many_tasks.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select("row.*"), docs)
    assert_valid_shard_assignment(
        to_tuples(written_df.select("row.text", "shard", "slot")), 5
    )


def test_null_group_keys_share_a_shard_and_null_sizes_count_as_zero(spark):
    docs = documents(spark, [(5, None), (None, None), (4, "a")])
    assigned_df = assign_shards(docs, 3, col("text"), col("doc_id"))
    assert_same_rows(assigned_df.select("size", "shard"), [(5, 0), (0, 0), (4, 1)])


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 3, same_text(), stored_size()).isEmpty()
