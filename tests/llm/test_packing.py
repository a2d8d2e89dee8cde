"""Tests for tokenization and best-fit vector bin packing."""

import math
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stillwell.llm import tokens
from stillwell.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from stillwell.llm.queries import PACKING_TOKENIZER, pack_documents, tokenizer_path
from stillwell.llm.tokens import tokenize_into_chunks
from tests.llm.corpus import documents, make_edge_case_rows, generate_random_text
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.frames import make_df


def reference_token_chunks(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            yield doc_id, chunk_index, start, len(
                token_ids[start : start + max_tokens]
            ), token_ids[start : start + max_tokens].tobytes()


def validate_and_count_sequences(placements, config):
    """Assert that each sequence is contiguous and within every capacity, and return the number of sequences.

    ``placements`` holds ``(sequence_id, offset, length)`` rows.
    """
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(
            amount <= capacity
            for amount, capacity in zip(usage, config.capacities, strict=True)
        )
    return len(sequences)


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_folder, sample_texts
):
    result = pack_documents(spark, sample_folder).toArrow()
    expected = [
        (*chunk, crc32(token_ids))
        for *chunk, token_ids in reference_token_chunks(
            sample_texts.items(), PACKING_TOKENIZER, 4096
        )
    ]
    assert_same_rows(result.drop_columns(["sequence_id", "offset"]), expected)
    min_sequences = math.ceil(sum(chunk[3] for chunk in expected) / 4096)
    assert (
        validate_and_count_sequences(
            to_tuples(result.select(["sequence_id", "offset", "length"])),
            PackingConfig(),
        )
        <= min_sequences + 1
    )


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_match_reference_tokenizer(spark, chance, name, word_by_word):
    fragments = [
        "a",
        "B",
        "J",
        "̌",
        "é",
        "'s",
        "7",
        ".",
        ",",
        "!",
        "*",
        " ",
        " ",
        "\n",
        "\x1c",
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(chance.choices(fragments, k=40))) for doc_id in range(300)
    ] + make_edge_case_rows()
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), tokenizer_path(name), 16, 1, word_by_word
    )
    assert_same_rows(chunks_df, reference_token_chunks(rows, name, 16))


@pytest.mark.parametrize("criterion", ["norm", "dot"])
def test_respects_all_capacity_limits(chance, criterion):
    config = PackingConfig(
        tokens=100, documents=5, attention=3_000, weights=(1, 1, 1), criterion=criterion
    )
    lengths = np.sort(
        [
            chance.choice([chance.randint(1, 4), chance.randint(1, 54)])
            for _ in range(1_000)
        ]
    )[::-1]
    min_sequences = max(
        lengths.sum() / 100, len(lengths) / 5, (lengths**2).sum() / 3_000
    )
    assert (
        validate_and_count_sequences(
            zip(*pack_best_fit(lengths, config), lengths, strict=True), config
        )
        <= 1.1 * min_sequences
    )


@pytest.mark.parametrize("criterion", ["norm", "dot"])
@pytest.mark.parametrize(
    ("weights", "sequence"), [((1, 0, 0), 1), ((0, 1, 0), 1), ((0, 0, 1), 0)]
)
def test_weights_determine_best_fit_sequence(criterion, weights, sequence):
    config = PackingConfig(tokens=100, weights=weights, criterion=criterion)
    assert pack_best_fit(np.array([70, 45, 45, 10]), config)[0].tolist() == [
        0,
        1,
        1,
        sequence,
    ]


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="60 tokens"):
        pack_best_fit(np.array([60]), PackingConfig(tokens=100, attention=3_000))


def test_packing_is_partition_independent_and_sequences_contain_their_chunks(
    spark, spark_in_many_tasks, chance
):
    rows = [
        (doc_id, generate_random_text(chance, chance.randint(0, 40)))
        for doc_id in range(200)
    ]
    config = PackingConfig(tokens=64, pool_pieces=50)
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack_pieces(
        tokenize_into_chunks(documents(spark, rows), tokenizer_file, 64, 1), config
    )
    reordered_df = documents(spark_in_many_tasks, rows[::-1])
    assert_same_rows(
        pack_pieces(tokenize_into_chunks(reordered_df, tokenizer_file, 64, 1), config),
        packed_df,
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_packs_duplicate_and_null_chunks_and_preserves_columns(spark):
    rows = [(1, 0, 3, "mine", "old")] * 300 + [(None, None, None, "mine", "old")]
    chunks_df = make_df(
        spark, rows, "doc_id long, piece int, length long, row string, offset string"
    )
    config = PackingConfig(tokens=9, pool_pieces=100)
    packed_df = pack_pieces(chunks_df, config)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), chunks_df.drop("offset"))
    placements = to_tuples(
        packed_df.select("sequence_id", "offset", "length").fillna(0)
    )
    assert 100 <= validate_and_count_sequences(placements, config) < 104


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_into_chunks(
            documents(spark, []), tokenizer_path(PACKING_TOKENIZER), 16, 1
        )
    ).isEmpty()


@pytest.mark.parametrize("criterion", ["norm", "dot"])
def test_best_fit_placement_matches_brute_force(chance, criterion):
    config = PackingConfig(
        tokens=64,
        documents=4,
        attention=2_048,
        weights=(1.0, 0.5, 0.25),
        criterion=criterion,
    )
    lengths, sequences, expected = [chance.randint(1, 45) for _ in range(400)], [], []

    def compute_utilization(chunk_lengths):
        usage = (
            sum(chunk_lengths),
            len(chunk_lengths),
            sum(length**2 for length in chunk_lengths),
        )
        return [
            amount / capacity
            for amount, capacity in zip(usage, config.capacities, strict=True)
        ]

    def compute_fit_cost(chunk_lengths, length):
        residual = [
            1 - utilization
            for utilization in compute_utilization([*chunk_lengths, length])
        ]
        factors = residual if criterion == "norm" else compute_utilization([length])
        return sum(
            weight**2 * x * y
            for weight, x, y in zip(config.weights, residual, factors, strict=True)
        )

    for length in lengths:
        feasible_ids = [
            sequence_id
            for sequence_id, chunk_lengths in enumerate(sequences)
            if max(compute_utilization([*chunk_lengths, length])) <= 1
        ]
        best_id = min(
            feasible_ids,
            key=lambda sequence_id: compute_fit_cost(sequences[sequence_id], length),
            default=len(sequences),
        )
        sequences += [] if feasible_ids else [[]]
        expected.append((best_id, sum(sequences[best_id])))
        sequences[best_id].append(length)
    assert list(zip(*pack_best_fit(np.array(lengths), config), strict=True)) == expected


def test_word_cache_stays_within_byte_limit(chance, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5_000)
    encoder = tokens._Encoder(
        Path(tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    for _ in range(5):
        texts = pa.array(
            [
                generate_random_text(chance, 500).title().replace("a ", "a?! ")
                for _ in range(3)
            ]
        )
        assert encoder.word_by_word(texts) == encoder.whole(texts)
        assert 0 < encoder._known.words.nbytes + encoder._known.ids.nbytes <= 5_000
