"""Build the segmentation lattice of texts under a SentencePiece vocabulary and sample paths through it.

Every path passes through the positions that no piece crosses, so the lattice splits into short, independent spans. The
forward and backward passes are vectorized over all spans in a batch, with one array operation per step. Only the rare
long span, such as a run of one repeated character, is processed individually.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import mul

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from stillwell.llm.hashing import GOLDEN_GAMMA, mix64

# The lattice uses about 150 bytes per character, so a single-text batch is sampled in chunks of about this length.
PART_CHARS = 1 << 18

# Spans longer than this many characters are processed individually, as an array operation per step no longer pays off.
LONG_STRETCH = 256

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000

# Edge id for a character that has no piece and uses byte fallback. 0 means no edge, and a piece's edge id is its piece
# id plus two.
_FALLBACK = 1


class PieceLattice:
    """Samples and decodes segmentations for a SentencePiece vocabulary with byte fallback.

    A path's probability is proportional to the product of its pieces' probabilities, raised to ``smoothing`` (Kudo,
    "Subword Regularization", 2018). A unigram model provides these probabilities. A BPE model only ranks its pieces, so
    they are derived from the ranks using Zipf's law.
    """

    def __init__(self, model_proto: bytes, smoothing: float = 1.0):
        processor = SentencePieceProcessor(model_proto=model_proto)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, self._byte_ids.tolist())):
            raise ValueError("Lossless encoding needs a model with byte fallback.")

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        self.pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in ids
        }
        weights = np.exp(
            smoothing
            * _scores_to_log_probs(
                np.array([processor.get_score(piece_id) for piece_id in ids])
            )
        )
        self.weights = dict(zip(ids, weights.tolist(), strict=True))
        self._edge_weights = np.zeros(len(processor) + 2)
        self._edge_weights[[_FALLBACK, *(piece_id + 2 for piece_id in ids)]] = [
            weights.min(),
            *weights,
        ]

        id_to_bytes = {
            piece_id: piece.encode() for piece_id, piece in self.pieces.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(processor))],
            pa.binary(),
        )
        self._joined_pairs = {
            first + second
            for piece in self.pieces.values()
            for first, second in pairwise(piece)
        }
        self._build_trie()

    def sample(self, texts: Sequence[str], seeds: np.ndarray) -> pa.ListArray:
        """Sample one segmentation per text. Each depends only on the text and its unsigned 64-bit seed."""
        prefixed = [f" {text}" if text else "" for text in texts]
        if len(prefixed) != 1:
            return self._sample_at_once(prefixed, seeds)
        chunks = [
            self._sample_at_once(
                [prefixed[0][start:end]],
                seeds + np.array([start], np.uint64) * GOLDEN_GAMMA,
            ).values
            for start, end in pairwise(self._cuts(prefixed[0]))
        ]
        return pa.ListArray.from_arrays(
            [0, sum(map(len, chunks))], pa.concat_arrays(chunks)
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text. Control pieces are skipped, and invalid byte sequences become U+FFFD."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        piece_bytes = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids.flatten()), mask=ids.is_null()
        )
        joined = pc.binary_join(piece_bytes, b"").to_pylist()
        return [
            None if text is None else text.decode(errors="replace").removeprefix(" ")
            for text in joined
        ]

    def _cuts(self, text: str) -> Iterator[int]:
        """Yield chunk boundaries: both ends of the text and, about every ``PART_CHARS``, a position no piece crosses."""
        yield 0
        pos = PART_CHARS
        while pos < len(text):
            if text[pos - 1 : pos + 1] in self._joined_pairs:
                pos += 1
            else:
                yield pos
                pos += PART_CHARS
        yield len(text)

    def _sample_at_once(self, texts: Sequence[str], seeds: np.ndarray) -> pa.ListArray:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        text_offsets = np.cumsum([0, *map(len, texts)])
        if not len(code_points):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))

        edges, starts = self._find_edges(code_points, text_offsets)
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        span_seeds = (seeds - text_offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA)[
            text_indices
        ]
        ends = np.append(starts[1:], len(code_points))
        is_short = ends - starts <= LONG_STRETCH
        edge_probs = self._filter_forward(edges, starts[is_short], ends[is_short])
        path = _sample_backward(
            edges, edge_probs, starts[is_short], ends[is_short], span_seeds[is_short]
        )
        for start, end, span_seed in zip(
            starts[~is_short], ends[~is_short], span_seeds[~is_short], strict=True
        ):
            self._filter_one_stretch(edges, start, edge_probs[:, start:end])
            _sample_single_span(edges, edge_probs, start, end, span_seed, path)
        return self._spell(path, code_points, text_offsets)

    def _build_trie(self) -> None:
        """Build a trie of all pieces. Each node is keyed by its parent's node id and its last character."""
        node_ids: dict[str, int] = {}
        for piece in self.pieces.values():
            for length in range(1, len(piece) + 1):
                node_ids.setdefault(piece[:length], len(node_ids))
        self._steps = pd.Index(
            [
                node_ids.get(prefix[:-1], -1) << 21 | ord(prefix[-1])
                for prefix in node_ids
            ]
        )
        self._first_steps = self._steps.get_indexer(
            -1 << 21 | np.arange(_NUM_CODE_POINTS)
        ).astype(np.int32)
        self._edge_of = np.zeros(
            len(node_ids) + 1, np.min_scalar_type(len(self._edge_weights))
        )
        self._edge_of[[node_ids[piece] for piece in self.pieces.values()]] = [
            piece_id + 2 for piece_id in self.pieces
        ]

    def _find_edges(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the edge ending at each position, for each piece length from 1, and the start of each span."""
        lookahead = np.append(code_points, 0)
        lookahead[text_offsets] = _NUM_CODE_POINTS
        positions = np.arange(len(code_points))
        nodes = self._first_steps.take(code_points).astype(np.int64)
        edges = [np.maximum(self._edge_of.take(nodes), _FALLBACK)]
        max_end = positions.copy()
        while len(active := np.flatnonzero(nodes >= 0)):
            positions = positions.take(active) + 1
            nodes = self._steps.get_indexer(
                nodes.take(active) << 21 | lookahead.take(positions)
            )
            matches = self._edge_of.take(nodes)
            edge_ids = np.zeros(len(code_points) + 1, matches.dtype)
            edge_ids[positions] = matches
            match_ends = positions.take(np.flatnonzero(matches != 0))
            max_end[match_ends - len(edges)] = match_ends
            edges.append(edge_ids)
        is_span_end = np.maximum.accumulate(max_end) == np.arange(len(code_points))
        return edges, np.concatenate([[0], np.flatnonzero(is_span_end)[:-1] + 1])

    def _filter_forward(
        self, edges: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return, per piece length and position, the probability that a path to that position ends with that piece.

        Only ratios of the forward sums are tracked, so spans of any length stay within floating-point range.
        """
        edge_probs = np.zeros((len(edges), len(edges[0])), np.float32)
        lengths = ends - starts
        starts = starts[np.argsort(-lengths, kind="stable")]
        prev_ratios: list[np.ndarray] = []
        for step, num_active in enumerate(
            len(starts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            positions = starts[:num_active] + step
            alphas = [
                1.0,
                *(ratio[:num_active] for ratio in prev_ratios[: len(edges) - 1]),
            ]
            terms = [
                self._edge_weights.take(edge_ids.take(positions)) * alpha
                for edge_ids, alpha in zip(edges, alphas)
            ]
            scale = 1 / sum(terms)
            for probs, term in zip(edge_probs, terms):
                probs[positions] = term * scale
            prev_ratios = [alpha * scale for alpha in alphas]
        return edge_probs

    def _filter_one_stretch(
        self, edges: list[np.ndarray], start: int, edge_probs: np.ndarray
    ) -> None:
        """Fill ``edge_probs`` in place for the span at ``start``. Only the scale factors are computed sequentially."""
        size = edge_probs.shape[1]
        max_lookback = len(edges) - 1
        scales, alphas = np.ones(size), [1.0]
        for offset in range(0, size, LONG_STRETCH):
            block, block_scales = (
                slice(start + offset, start + min(offset + LONG_STRETCH, size)),
                [],
            )
            for weights in zip(
                *(
                    self._edge_weights.take(edge_ids[block]).tolist()
                    for edge_ids in edges
                )
            ):
                block_scales.append(scale := 1 / sum(map(mul, weights, alphas)))
                alphas = [1.0, *[alpha * scale for alpha in alphas[:max_lookback]]]
            scales[offset : offset + LONG_STRETCH] = block_scales
        ratios = np.ones(size)
        for probs, edge_ids in zip(edge_probs, edges):
            probs[:] = (
                self._edge_weights.take(edge_ids[start : start + size])
                * ratios
                * scales
            )
            ratios[1:] = (ratios * scales)[:-1]

    def _spell(
        self, path: np.ndarray, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> pa.ListArray:
        """Convert a path to one list of piece ids per text, using byte fallback for characters that have no piece."""
        positions = np.flatnonzero(path != 0)
        ids = path.take(positions).astype(np.int32) - 2
        if (is_unknown := ids < 0).any():
            unknown = code_points[positions[is_unknown]]
            counts = np.ones(len(ids), np.int64)
            counts[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown, "right"
            )
            ids = ids.repeat(counts)
            positions = positions.repeat(counts)
            ids[ids < 0] = self._byte_ids[
                np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
            ]
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, text_offsets).astype(np.int32), ids
        )


def _sample_backward(
    edges: list[np.ndarray],
    edge_probs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Sample a path backward from the end of each span, recording each sampled edge at its last character."""
    path = np.zeros_like(edges[0])
    positions = ends - 1
    while len(positions):
        path[positions], lengths = _sample_edges(edges, edge_probs, positions, seeds)
        positions = positions - lengths
        active = np.flatnonzero(positions >= starts)
        positions = positions.take(active)
        starts = starts.take(active)
        seeds = seeds.take(active)
    return path


def _sample_single_span(
    edges: list[np.ndarray],
    edge_probs: np.ndarray,
    start: int,
    end: int,
    seed: np.uint64,
    path: np.ndarray,
) -> None:
    """Sample one span into ``path``. Each draw depends only on its position, so all are made before backtracking."""
    edge_ids, lengths = _sample_edges(edges, edge_probs, np.arange(start, end), seed)
    visited, steps = [], lengths.tolist()
    pos = len(steps) - 1
    while pos >= 0:
        visited.append(pos)
        pos -= steps[pos]
    path[start:end][visited] = edge_ids[visited]


def _sample_edges(
    edges: list[np.ndarray],
    edge_probs: np.ndarray,
    end_positions: np.ndarray,
    seeds: np.ndarray | np.uint64,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample an edge ending at each of ``end_positions`` and return the edge ids and their lengths."""
    draws = (
        mix64(seeds + end_positions.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(40)
    ).astype(np.float32) / (1 << 24)
    edge_ids = edges[0].take(end_positions)
    lengths = np.ones(len(end_positions), np.int64)
    pending = np.arange(len(end_positions))
    positions = end_positions
    draws = draws - edge_probs[0].take(end_positions)
    for length_idx in range(1, len(edges)):
        if not len(active := np.flatnonzero(draws >= 0)):
            break
        pending = pending.take(active)
        positions = positions.take(active)
        draws = draws.take(active) - edge_probs[length_idx].take(positions)
        selected = np.flatnonzero(draws < 0)
        lengths[pending.take(selected)] = length_idx + 1
        edge_ids[pending.take(selected)] = edges[length_idx].take(
            positions.take(selected)
        )
    return edge_ids, lengths


def _scores_to_log_probs(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or Zipf log probabilities for a BPE model.

    All-integer scores are the negated ranks of a BPE model, whose ids follow the merge order.
    """
    if (scores != np.round(scores)).any():
        return scores
    zipf = 1 / np.arange(1, len(scores) + 1)
    return np.log(zipf / zipf.sum())
