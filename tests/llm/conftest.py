import random

import pytest

from stillwell.llm import line_dedup, near_dedup
from stillwell.llm.staging import stage
from tests.support.compare import read_table_rows


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture(scope="session")
def sample_texts(sample_folder):
    return {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_folder, "documents")
    }


@pytest.fixture(scope="session")
def spark_in_many_tasks(spark):
    """Return a session without AQE partition coalescing or auto-broadcast joins, so tiny tables stay partitioned."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the number of candidate pairs sent to verification at each step of a similarity search."""
    pair_counts = []
    for similarity_cls in (
        line_dedup._LineSimilarity,
        near_dedup._ShingleSetSimilarity,
    ):

        def count_and_confirm(self, pairs_df, original_confirm=similarity_cls.confirm):
            pairs_df = stage(pairs_df)
            pair_counts.append(pairs_df.count())
            return original_confirm(self, pairs_df)

        monkeypatch.setattr(similarity_cls, "confirm", count_and_confirm)
    return pair_counts
