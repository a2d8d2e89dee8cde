"""FP-tree (Han et al., 2000) over a block of documents, with branch-and-bound search.

Each document is represented as a path of its terms in descending order of frequency, so similar documents share a
prefix. Sorting the paths makes every subtree a contiguous range of documents. Each node stores the maximum count of
each term and the minimum length norm in its subtree. Scores increase with the count and decrease with the norm, so
these values give an upper bound on the score of every document in the subtree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stillwell.llm.ranking import TopKAccumulator

# Adjacent subtrees with at most this many documents in total are merged into one leaf, which is scored as a batch.
LEAF_DOCUMENTS = 32

# Maps term counts and document length norms to the term's score contribution per unit of weight.
Saturation = Callable[[np.ndarray, np.ndarray], np.ndarray]

# A posting packs the term into the high bits and the count into the low bits, so postings sort by (term, count).
_COUNT_BITS = 32
_COUNT_MASK = (1 << _COUNT_BITS) - 1


@dataclass
class _Node:
    """Subtree covering the document range [``first``, ``end``). ``peaks`` holds the maximum posting of each term."""

    first: int
    end: int
    children: list[_Node] = field(default_factory=list)
    peaks: np.ndarray = field(init=False)
    least_norm: int = field(init=False)


class TermTree:
    """Search index over documents with at least one term each. Term ids are assigned by descending frequency.

    Args:
        sizes: Number of consecutive entries in ``terms`` and ``counts`` that belong to each document.
    """

    def __init__(
        self,
        ids: np.ndarray,
        norms: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
    ):
        term_order = np.argsort(
            np.repeat(np.arange(len(ids)), sizes) << _COUNT_BITS | terms
        )
        postings = (terms << _COUNT_BITS | counts)[term_order]
        starts = _offsets(sizes)
        term_buffer = pa.py_buffer(terms[term_order].astype(">u4"))
        paths = pa.Array.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(4 * starts), term_buffer]
        )
        doc_order = pc.sort_indices(paths).to_numpy()

        self._ids = ids[doc_order]
        self._norms = norms[doc_order]
        self._sizes = sizes[doc_order]
        self._starts = _offsets(self._sizes)
        self._postings = postings[
            np.repeat(starts[doc_order] - self._starts[:-1], self._sizes)
            + np.arange(len(postings))
        ]
        self._root = self._grow(self._shared_depths())

    def search(
        self, queries: np.ndarray, saturation: Saturation, top_k: TopKAccumulator
    ) -> int:
        """Add the documents that meet each query's score threshold to ``top_k``. Return the number of pairs scored.

        All queries share one depth-first traversal. A subtree is pruned for a query when its upper bound is below that
        query's threshold.

        Args:
            queries: Array with three rows: query indices in ascending order, their terms, and the term weights.
        """
        term_index = np.zeros(
            max(queries[1].max(), self._root.peaks[-1] >> _COUNT_BITS) + 1, np.int64
        )
        stack, num_scored = [(self._root, queries)], 0
        while stack:
            node, queries = stack.pop()
            (query_ids, terms, weights), node_terms = queries, node.peaks >> _COUNT_BITS
            term_index[node_terms] = np.arange(len(node_terms))
            positions = term_index[terms].clip(max=len(node_terms) - 1)
            term_bounds = (
                weights
                * saturation(node.peaks & _COUNT_MASK, node.least_norm)[positions]
                * (node_terms[positions] == terms)
            )
            upper_bounds = np.zeros_like(top_k.floors)
            np.add.at(upper_bounds, query_ids, term_bounds)
            queries = queries.compress(
                (term_bounds > 0) & (upper_bounds >= top_k.floors)[query_ids], axis=1
            )
            if queries.size and node.children:
                stack += [(child, queries) for child in reversed(node.children)]
            elif queries.size:
                num_scored += self._score_leaf(
                    node, queries, term_index, saturation, top_k
                )
        return num_scored

    def _score_leaf(
        self,
        leaf: _Node,
        queries: np.ndarray,
        term_index: np.ndarray,
        saturation: Saturation,
        top_k: TopKAccumulator,
    ) -> int:
        (query_ids, terms, weights), postings, doc_range = (
            queries,
            self._postings_of(leaf),
            slice(leaf.first, leaf.end),
        )
        doc_indices = np.repeat(
            np.arange(leaf.end - leaf.first), self._sizes[doc_range]
        )
        term_doc_matrix = np.zeros((len(leaf.peaks), leaf.end - leaf.first), np.int64)
        term_doc_matrix[term_index[postings >> _COUNT_BITS], doc_indices] = saturation(
            postings & _COUNT_MASK, self._norms[doc_range][doc_indices]
        )
        query_starts = np.flatnonzero(np.diff(query_ids, prepend=-1))
        scores = np.add.reduceat(
            term_doc_matrix[term_index[terms]] * weights[:, None], query_starts
        )
        rows, columns = np.nonzero(
            scores >= top_k.floors[query_ids[query_starts], None]
        )
        top_k.offer(
            query_ids[query_starts][rows],
            scores[rows, columns],
            self._ids[doc_range][columns],
        )
        return scores.size

    def _shared_depths(self) -> np.ndarray:
        """Return the length of the longest common prefix of each path and the previous one."""
        terms = self._postings >> _COUNT_BITS
        positions = np.arange(len(self._postings))
        depths = positions - np.repeat(self._starts[:-1], self._sizes)
        previous_sizes = np.repeat(np.append(0, self._sizes[:-1]), self._sizes)
        is_shared = (depths < previous_sizes) & (
            terms == terms[positions - previous_sizes]
        )
        return np.minimum.reduceat(
            np.where(is_shared, len(terms), depths), self._starts[:-1]
        ).clip(max=self._sizes)

    def _grow(self, prefix_lengths: np.ndarray) -> _Node:
        nodes = [_Node(0, len(self._ids))]
        for node in nodes:
            if node.end - node.first > LEAF_DOCUMENTS:
                node.children = list(_split_node(node, prefix_lengths))
                nodes += node.children
        for node in reversed(nodes):
            postings = np.sort(
                np.concatenate(
                    [child.peaks for child in node.children]
                    or [self._postings_of(node)]
                )
            )
            node.peaks = postings[np.diff(postings >> _COUNT_BITS, append=-1) != 0]
            node.least_norm = self._norms[node.first : node.end].min()
        return nodes[0]

    def _postings_of(self, node: _Node) -> np.ndarray:
        return self._postings[self._starts[node.first] : self._starts[node.end]]


def _split_node(node: _Node, prefix_lengths: np.ndarray) -> Iterator[_Node]:
    """Split a node's range where its paths first diverge. Identical paths are treated as diverging at their end."""
    depths = prefix_lengths[node.first + 1 : node.end]
    start = previous_split = node.first
    for split in [
        *(np.flatnonzero(depths == depths.min()) + node.first + 1).tolist(),
        node.end,
    ]:
        if split - start > LEAF_DOCUMENTS and previous_split > start:
            yield _Node(start, previous_split)
            start = previous_split
        previous_split = split
    yield _Node(start, node.end)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))
