"""Tests for hard negative mining against a brute-force reference that scores every row for every anchor."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, rand

from stillwell.llm import hard_negatives as mining_module
from stillwell.llm.hard_negatives import MiningConfig, mine_hard_negatives
from stillwell.llm.hilbert import hilbert_keys
from stillwell.llm.queries import mine_triplets
from stillwell.llm.vector_blocks import (
    VectorBatch,
    ScoreWindows,
    prune_blocks,
    write_blocks,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, run_corpus_sql
from tests.support.compare import assert_same_rows, assert_same_table
from tests.support.frames import make_df, count_scanned_rows


def reference_triplets(rows):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e20 for x in vector)
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % 10 == 0
    ):
        scored = [
            (
                sum(x * y for x, y in zip(anchor_vector, vector, strict=False)),
                vec_id,
                label,
            )
            for vec_id, vector, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(negatives[:10], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def run_hard_negative_mining(spark, rows, config=MiningConfig()):
    embeddings_df = make_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    extra_columns = {
        name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name != "label"
    }
    return mine_hard_negatives(
        embeddings_df.withColumns(extra_columns), col("vec_id") % 10 == 0, config
    )


def test_query_matches_reference_sql(spark, sample_folder):
    assert_same_table(
        mine_triplets(spark, sample_folder).toArrow(),
        run_corpus_sql("triplets", sample_folder),
    )


def test_ties_duplicates_and_edge_cases_match_brute_force_across_batches(
    spark_in_many_tasks, chance, monkeypatch
):
    monkeypatch.setattr(mining_module, "WAVE_BYTES", 15_000)
    vectors = [[round(chance.gauss(0, 1), 1) for _ in range(3)] for _ in range(800)] + [
        [0.5, 0.5, -0.5]
    ] * 400
    rows = [(i - 100, vector, chance.randrange(3)) for i, vector in enumerate(vectors)]
    edge_case_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 3,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e300],
        [1.0] * 5,
    ]
    edge_case_vectors += [
        [3e6 + 0.01, 1.0],
        [3e6 + 0.02, 1.0],
        [2e6 + 0.03, 3.0],
        [2e6 + 0.03, 3.01],
    ]
    rows += [
        (5_000 + 5 * i, vector, i // 11) for i, vector in enumerate(edge_case_vectors)
    ]
    rows += [
        rows[0],
        (None, [1.0], 1),
        (6_000, [1.0], None),
        (6_010, [1.0], 7),
        (6_020, [1.0], 8),
        (6_021, [-1.0], 8),
    ]
    assert_same_rows(
        run_hard_negative_mining(
            spark_in_many_tasks, rows, MiningConfig(block_rows=16)
        ),
        reference_triplets(rows),
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
    )


def test_prunes_blocks_outside_score_window(spark):
    vector = array(rand(1) * 2 - 1, rand(2) * 2 - 1)
    vectors_df = spark.range(20_000).withColumns(
        {"label": col("id"), "vector": vector, "is_anchor": lit(False)}
    )
    blocks_df = write_blocks(vectors_df, scale=100, block_rows=50)
    anchor = VectorBatch(np.array([-1]), np.array([-1]), np.array([[1, 0]], np.int32))
    windows = ScoreWindows(
        anchor, np.array([0]), np.array([60]), np.array([65]), same_label=False
    )
    assert (
        0
        < count_scanned_rows(
            prune_blocks(blocks_df, spark.sparkContext.broadcast(windows))
        )
        < blocks_df.count() / 5
    )


def test_input_without_anchors_or_positives_returns_no_rows(spark):
    for rows in ([], [(0, None, 1)], [(1, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 2)]):
        assert run_hard_negative_mining(spark, rows).isEmpty()
