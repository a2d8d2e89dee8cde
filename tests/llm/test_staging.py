"""Tests for staging intermediate tables."""

import logging
from concurrent.futures import ThreadPoolExecutor

from stillwell.llm import memory
from stillwell.llm.staging import (
    HASHED_ROWS_PER_TASK,
    hint_shuffle_hash_if_small,
    stage,
)
from stillwell.operators.joins import shuffle_partitions
from tests.support.frames import get_physical_plan


def test_concurrent_writes_preserve_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "77m")
    with ThreadPoolExecutor(4) as pool:
        assert [
            df.count() for df in pool.map(stage, map(session.range, range(8)))
        ] == list(range(8))
    assert session.conf.get(config_key) == "77m"


def test_memory_release_after_write_is_rate_limited(spark, monkeypatch, caplog):
    monkeypatch.setattr(memory, "_next_release", 0.0)
    monkeypatch.setattr(memory, "LEAST_INTERVAL", 3_600.0)
    with caplog.at_level(logging.DEBUG, memory.__name__):
        assert [stage(spark.range(row_count)).count() for row_count in range(3)] == [
            0,
            1,
            2,
        ]
    (message,) = [
        record.getMessage()
        for record in caplog.records
        if record.name == memory.__name__
    ]
    assert message.startswith("Trim native heap")


def test_oversized_build_side_falls_back_to_sort_merge_join(spark):
    max_build_rows = HASHED_ROWS_PER_TASK * shuffle_partitions(spark)
    for row_count, expected_join in [
        (max_build_rows, "ShuffledHashJoin"),
        (max_build_rows + 1, "SortMergeJoin"),
    ]:
        assert expected_join in get_physical_plan(
            spark.range(9).join(
                hint_shuffle_hash_if_small(spark.range(5), row_count), "id"
            )
        )
