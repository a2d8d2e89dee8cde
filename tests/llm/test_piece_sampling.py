"""Tests for SentencePiece segmentation sampling."""

import math
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stillwell.llm.piece_lattice import PieceLattice
from stillwell.llm.piece_sampling import decode_pieces, sample_pieces
from stillwell.llm.queries import PIECE_MODEL, sample_segmentations, tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_random_text
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.frames import make_df


@pytest.fixture(scope="module")
def model():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def lattice(model):
    return PieceLattice(Path(model).read_bytes(), smoothing=0.2)


def enumerate_segmentations(text, pieces):
    if not text:
        yield ()
    for piece_id, piece in pieces.items():
        if text.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


def test_query_round_trips_and_ids_decode_with_sentencepiece(
    spark, sample_folder, sample_texts, model
):
    processor = SentencePieceProcessor(model_file=model)
    rows = to_tuples(sample_segmentations(spark, sample_folder))
    expected = [
        (doc_id, text, 0, sha256(text.encode()).hexdigest())
        for doc_id, text in sample_texts.items()
    ]
    decoded = [
        (doc_id, processor.decode(ids), len(ids) - num_pieces, digest)
        for doc_id, ids, num_pieces, digest in rows
    ]
    assert_same_rows(decoded, expected)


@pytest.mark.parametrize("text", ["water", "to  be", "éaaaa"])
def test_sampled_path_frequencies_match_exact_probabilities(lattice, text):
    candidate_pieces = {
        piece_id: piece
        for piece_id, piece in lattice.pieces.items()
        if piece in f" {text}"
    }
    weights = {
        path: math.prod(lattice.weights[piece_id] for piece_id in path)
        for path in enumerate_segmentations(f" {text}", candidate_pieces)
    }
    num_samples = 50_000
    seeds = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    path_counts = Counter(
        map(tuple, lattice.sample([text] * num_samples, seeds).to_pylist())
    )
    assert len(weights) > 5 and set(path_counts) <= set(weights)
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(path_counts[path] - expected) <= 5 * math.sqrt(expected) + 1


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁a\n<s>0x"), max_size=5))
def test_any_text_round_trips(lattice, texts):
    assert (
        lattice.decode(lattice.sample(texts, np.arange(len(texts), dtype=np.uint64)))
        == texts
    )


def test_chunking_long_text_does_not_change_sample(lattice, chance, monkeypatch):
    texts = [generate_random_text(chance, 2_000)]
    seeds = np.array([5], np.uint64)
    unchunked = lattice.sample(texts, seeds)
    monkeypatch.setattr("stillwell.llm.piece_lattice.PART_CHARS", 100)
    assert lattice.sample(texts, seeds) == unchunked


def test_long_segment_threshold_does_not_change_sample(lattice, chance, monkeypatch):
    texts = [
        generate_random_text(chance, 200),
        "a" * 1_500,
        f"x{' ' * 700}{'-' * 900}é",
    ]
    seeds = np.arange(3, dtype=np.uint64)
    samples = []
    for threshold in (1, 256, 10_000):
        monkeypatch.setattr("stillwell.llm.piece_lattice.LONG_STRETCH", threshold)
        samples.append(lattice.sample(texts, seeds))
    assert samples[0] == samples[1] == samples[2]


def test_million_repeated_characters_round_trip(lattice):
    assert lattice.decode(lattice.sample(["a" * 10**6], np.zeros(1, np.uint64))) == [
        "a" * 10**6
    ]


def test_edge_case_rows_round_trip(spark, model):
    rows = [*make_edge_case_rows(), (1, "a" * 5_000), (2, " " * 3_000)]
    assert_same_rows(
        decode_pieces(sample_pieces(documents(spark, rows), model), model).drop("ids"),
        rows,
    )


def test_sampling_is_determined_by_row_key_and_seed(spark, chance, model):
    docs = documents(
        spark,
        [
            (doc_id, text)
            for text in [generate_random_text(chance, 60)]
            for doc_id in range(30)
        ],
    )
    baseline = to_tuples(sample_pieces(docs.coalesce(1), model))
    assert_same_rows(sample_pieces(docs.repartition(7), model), baseline)
    assert (
        len(
            {
                tuple(ids)
                for _, ids in baseline + to_tuples(sample_pieces(docs, model, seed=1))
            }
        )
        == 60
    )


def test_decodes_externally_encoded_ids(spark, model):
    ids = SentencePieceProcessor(model_file=model).encode(
        " Still water\n", add_bos=True, add_eos=True
    )
    encoded_df = make_df(
        spark,
        [(1, ids), (2, [ids[2], None]), (3, [258])],
        "doc_id long, ids array<int>",
    )
    assert_same_rows(
        decode_pieces(encoded_df, model).drop("ids"),
        [(1, " Still water\n"), (2, None), (3, "�")],
    )


def test_empty_input(spark, model):
    assert decode_pieces(sample_pieces(documents(spark, []), model), model).isEmpty()
