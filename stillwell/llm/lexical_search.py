"""Top-k BM25 retrieval for a set of queries, using integer scores so that rankings are identical across machines."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, pmod, size, xxhash64

from stillwell.llm.batches import map_arrow_slices, map_tasks
from stillwell.llm.columns import doc_id, text_or_empty
from stillwell.llm.ranking import TopKAccumulator, top_k_per_group
from stillwell.llm.staging import stage, stage_all
from stillwell.llm.term_tree import TermTree

# Approximate size of the query block broadcast for one pass over the corpus, and the overhead counted per query.
QUERY_BLOCK_BYTES = 8 << 20
BYTES_PER_QUERY = 256

# Size of the batch of term vectors indexed by one tree.
TREE_BYTES = 4 << 20

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


@dataclass(frozen=True)
class Bm25Config:
    """Fixed-point BM25 parameters. Scores are scaled by about 1e9 and omit the constant factor k1 + 1.

    Attributes:
        k1_tenths: The term frequency saturation parameter k1, in tenths.
        b_percent: The document length normalization parameter b, as a percentage.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, holders: int, documents: int) -> int:
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))

    def norm(self, length: int, documents: int, total_length: int) -> int:
        """Return the length normalization factor, which is 100 for a document of average length."""
        return (
            100 - self.b_percent + self.b_percent * length * documents // total_length
        )

    def saturation(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def search_bm25(
    docs: DataFrame, items: DataFrame, keep: int = 20, bm25: Bm25Config = Bm25Config()
) -> DataFrame:
    """Return the exact top ``keep`` documents scoring above 0 for each query (``item_id``, ``text``) in ``items``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each term is weighted by its
    frequency in the query, corpus statistics cover all documents, and ties are broken by ascending ``doc_id``.

    Each document is read once per query block and reduced to the frequencies of the query terms. Every task searches a
    :class:`TermTree` of its own documents, so only its local top-k results are shuffled, regardless of data skew.

    Null or empty text has no terms and matches nothing, and empty input returns no rows. Long texts are not truncated.
    Every row of ``docs`` counts as a document, including duplicates; rows with a null id only contribute to the corpus
    statistics. Queries are deduplicated by id and text, and each distinct query is ranked separately, even if its id is
    null. Other columns are ignored.

    Returns:
        ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.
    """
    queries = stage(items.select(col("item_id").cast("long"), _text_bytes()).distinct())
    total_bytes = queries.agg(F.sum(F.length("text") + BYTES_PER_QUERY)).first()[0] or 0
    num_blocks = math.ceil(total_bytes / QUERY_BLOCK_BYTES)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    results = (
        _search_top_k(docs, queries.filter(block_id == block).collect(), keep, bm25)
        for block in range(num_blocks)
    )
    return stage_all(
        docs.sparkSession, results, "item_id long, rank int, doc_id long, score long"
    )


def _search_top_k(
    docs: DataFrame, queries: Sequence[Row], keep: int, bm25: Bm25Config
) -> DataFrame:
    term_ids: dict[bytes, int] = {}
    query_terms = [
        (query, term_ids.setdefault(term, len(term_ids)), tf)
        for query, row in enumerate(queries)
        for term, tf in Counter(
            bytes(row.text).translate(_NORMALIZATION_TABLE).split()
        ).items()
    ]
    term_vectors = stage(_build_term_vectors(docs, list(term_ids)))
    num_docs, total_length = term_vectors.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    doc_freqs = Counter(
        dict(
            term_vectors.select(explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .collect()
        )
    )

    doc_freq_array = np.array(
        [doc_freqs[term] for term in range(len(term_ids))], np.int64
    )
    ranks = np.argsort(np.argsort(-doc_freq_array, kind="stable"))
    weights = [
        (query, ranks[term], tf * bm25.weight(doc_freqs[term], num_docs))
        for query, term, tf in query_terms
    ]
    item_ids = pa.array([row.item_id for row in queries], pa.int64())
    query_broadcast = docs.sparkSession.sparkContext.broadcast(
        (np.array(weights, np.int64).T.copy(), ranks, item_ids)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        weights, ranks, item_ids = query_broadcast.value
        top_k = TopKAccumulator(np.ones(len(item_ids)), keep)
        for batch in batches:
            norms = np.array(
                [
                    bm25.norm(length, num_docs, total_length)
                    for length in batch["length"].to_pylist()
                ]
            )
            terms, counts = (
                batch[name].flatten().to_numpy() for name in ("terms", "counts")
            )
            sizes = batch["terms"].value_lengths().to_numpy()
            tree = TermTree(
                batch["doc_id"].to_numpy(), norms, sizes, ranks[terms], counts
            )
            tree.search(weights, bm25.saturation, top_k)
        query_indices, scores, doc_ids = top_k.settle()
        yield query_indices, item_ids.take(query_indices), doc_ids, scores

    matching_docs = term_vectors.filter(col("doc_id").isNotNull() & (size("terms") > 0))
    candidates = map_tasks(
        matching_docs,
        search_partition,
        "item long, item_id long, doc_id long, score long",
        TREE_BYTES,
    )
    return top_k_per_group(candidates, ["item"], "score", "doc_id", keep)


def _build_term_vectors(docs: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Return each document's ``length`` in tokens, with the ids (``terms``) and ``counts`` of its vocabulary terms."""
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary, pa.binary())
    )

    def count_terms(batch: pa.RecordBatch) -> Sequence:
        normalized = pa.array(
            [
                text.translate(_NORMALIZATION_TABLE).strip() or None
                for text in batch["text"].to_pylist()
            ],
            pa.binary(),
        )
        tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
        lengths = tokens.value_lengths().fill_null(0).to_numpy()
        term_ids = (
            pc.index_in(tokens.flatten().view(pa.binary()), vocab_broadcast.value)
            .fill_null(-1)
            .to_numpy()
        )
        row_keys = np.arange(len(lengths) + 1) << 32
        postings, counts = np.unique(
            (np.repeat(row_keys[:-1], lengths) | term_ids)[term_ids >= 0],
            return_counts=True,
        )
        offsets = np.searchsorted(postings, row_keys).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (postings, counts)
        ]
        return batch["doc_id"], lengths.astype(np.int64), *list_arrays

    texts = docs.select(doc_id(), _text_bytes())
    return map_arrow_slices(
        texts,
        count_terms,
        "doc_id long, length long, terms array<int>, counts array<int>",
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")
