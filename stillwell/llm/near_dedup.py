"""Near-duplicate document detection: a Hamming join on MinHash signatures, verified by exact Jaccard similarity."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when, xxhash64
from xxhash import xxh3_128_digest

from stillwell.llm.batches import map_arrow_slices
from stillwell.llm.bloom import BloomLookup
from stillwell.llm.buckets import (
    find_connected_components,
    filter_shared_buckets,
    join_pair_details,
)
from stillwell.llm.columns import nest_documents, doc_id, text_or_empty
from stillwell.llm.hamming import HammingIndex
from stillwell.llm.hashing import hash_ngrams, hash_words
from stillwell.llm.parity import similarity_prefilters, build_parity_sketches
from stillwell.llm.prefixes import build_prefix_postings
from stillwell.llm.staging import stage
from stillwell.operators.joins import shuffle_partitions

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    index: HammingIndex | None = None,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter text
    is a single shingle. Identical sets are collapsed into one node before the search. Every edge is verified against
    the full sets. The default ``index`` has a false negative rate of 1 in 100,000 for pairs exactly at the threshold,
    and a lower rate above it.

    A null text or one without words has an empty set and matches nothing. A row with a null id also matches nothing,
    and is kept with a null component. Rows with the same id are treated as one document with the edges of all its
    texts, and each receives its result. Very long texts are shingled in full. Other columns are ignored, and empty
    input returns no rows.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``.
    """
    index = index or HammingIndex.for_similarity(threshold)
    texts = docs.select(
        doc_id().alias("node"), text_or_empty().cast("binary").alias("text")
    )
    doc_signatures = stage(_compute_signatures(texts, shingle_words, index))

    signature_cols = [
        col("signature")[i].alias(name) for i, name in enumerate(index.columns)
    ]
    distinct_sets = (
        doc_signatures.dropna()
        .groupBy("digest", "signature")
        .agg(F.min("node").alias("node"))
    )
    signatures = stage(distinct_sets.select("digest", "node", *signature_cols))
    # Each signature expands to over a hundred postings, so use more partitions than the input size alone would need.
    members = filter_shared_buckets(
        index.postings(
            signatures.repartition(shuffle_partitions(docs.sparkSession), "node")
        )
    )

    candidates = BloomLookup(stage(members.select("node").distinct()), ["node"])
    similarity = _ShingleSetSimilarity(
        stage(candidates.inner_join(signatures.drop("digest"))),
        stage(candidates.inner_join(texts).distinct()),
        index,
        shingle_words,
        Fraction(str(threshold)),
    )
    components = find_connected_components(members, similarity)

    canonical_nodes = signatures.select("digest", col("node").alias("leader"))
    canonical_id = when(col("node").isNotNull(), coalesce("leader", "node"))
    with_canonical = doc_signatures.join(canonical_nodes, "digest", "left").withColumn(
        "leader", canonical_id
    )
    texts_per_id = (
        doc_signatures.dropna(subset="node")
        .groupBy("node")
        .agg(count_distinct(xxhash64("digest")).alias("n"))
    )
    if not (reused_ids := texts_per_id.filter(col("n") > 1)).isEmpty():
        components.union(
            with_canonical.join(reused_ids, "node", "left_semi")
            .select("node", "leader")
            .toDF("a", "b")
        )
    return components.find(with_canonical, "leader", "component_id").select(
        col("node").alias("doc_id"),
        "n_shingles",
        "component_id",
        col("node").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return the documents that :func:`near_duplicates` keeps, with all columns and with repeated rows deduplicated.

    Documents without a duplicate are not shuffled.
    """
    results_by_id = (
        near_duplicates(docs, shingle_words, threshold)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    id_stats = results_by_id.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    affected_ids = stage(id_stats.filter(~col("kept") | (col("rows") > 1)))
    lookup = BloomLookup(affected_ids, ["doc_id"])
    nested_docs = nest_documents(docs, doc_id())
    kept_docs = lookup.anti_join(nested_docs).select("doc")
    if not affected_ids.filter("kept").isEmpty():
        repeated_docs = (
            lookup.inner_join(nested_docs)
            .filter("kept")
            .withColumn("text", col("doc.text"))
        )
        kept_docs = kept_docs.union(
            repeated_docs.dropDuplicates(["doc_id", "text"]).select("doc")
        )
    return kept_docs.select("doc.*")


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        )
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the shingles in :func:`shingle_set`."""
    word_hashes = hash_words(text.lower().split())
    shingles = np.sort(hash_ngrams(word_hashes, min(shingle_words, len(word_hashes))))
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _compute_signatures(
    texts: DataFrame, shingle_words: int, index: HammingIndex
) -> DataFrame:
    """Return each ``node`` with its shingle count and, if that is nonzero, a 128-bit ``digest`` and a ``signature``."""

    def fingerprint_text(text: bytes) -> tuple:
        shingles = _hash_shingles(text, shingle_words)
        if not len(shingles):
            return 0, None, None
        return len(shingles), xxh3_128_digest(shingles.tobytes()), index.sign(shingles)

    def fingerprint_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["node"], *map(
            list, zip(*map(fingerprint_text, batch["text"].to_pylist()), strict=True)
        )

    return map_arrow_slices(
        texts,
        fingerprint_batch,
        "node long, n_shingles long, digest binary, signature array<long>",
    )


@dataclass(frozen=True)
class _ShingleSetSimilarity:
    """Filters pairs by Hamming distance of ``signatures``, then verifies the exact Jaccard similarity of ``texts``."""

    signatures: DataFrame
    texts: DataFrame
    index: HammingIndex
    shingle_words: int
    threshold: Fraction

    def confirm(self, pairs: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        threshold = self.threshold

        def verify_batch(batch: pa.RecordBatch) -> Sequence:
            cached_shingle_set = lru_cache(maxsize=None)(
                partial(shingle_set, shingle_words=shingle_words)
            )
            is_similar = []
            for text_pair in zip(
                batch["a_text"].to_pylist(), batch["b_text"].to_pylist(), strict=True
            ):
                a_set, b_set = map(cached_shingle_set, text_pair)
                overlap = len(a_set & b_set)
                is_similar.append(
                    overlap > 0
                    and overlap >= threshold * (len(a_set) + len(b_set) - overlap)
                )
            return batch.select(["a", "b"]).filter(pa.array(is_similar)).columns

        candidates = (
            join_pair_details(pairs, self.signatures)
            .filter(self.index.is_close())
            .select("a.node", "b.node")
        )
        text_pairs = join_pair_details(
            stage(candidates.toDF("a", "b")), self.texts
        ).select("a.node", "b.node", "a.text", "b.text")
        return map_arrow_slices(
            text_pairs.toDF("a", "b", "a_text", "b_text"),
            verify_batch,
            "a long, b long",
        )

    def sketches(self, nodes: DataFrame) -> DataFrame:
        return build_parity_sketches(self._sets(nodes))

    def prefixes(self, nodes: DataFrame) -> DataFrame:
        return build_prefix_postings(self._sets(nodes), nodes.count(), self.threshold)

    def may_match(self) -> tuple[Column, Column]:
        return similarity_prefilters(self.threshold)

    def _sets(self, nodes: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def shingle_batch(batch: pa.RecordBatch) -> Sequence:
            shingle_sets = [
                _hash_shingles(text, shingle_words).view(np.int64)
                for text in batch["text"].to_pylist()
            ]
            return batch["node"], shingle_sets

        return map_arrow_slices(
            self.texts.join(nodes, "node"),
            shingle_batch,
            "node long, members array<long>",
        )
