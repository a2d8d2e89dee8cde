"""Document quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularized-leader.

Uses the FTRL-Proximal update rule (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64
from pyspark.sql.types import StructType

from stillwell.llm.batches import map_arrow_slices
from stillwell.llm.columns import nest_documents, doc_id, text_or_empty
from stillwell.llm.hashing import hash_ngrams, hash_words
from stillwell.llm.staging import stage

_PUNCTUATION = string.punctuation.encode()
_WORDS_ONLY_TABLE = bytes(32 if byte in _PUNCTUATION else byte for byte in range(256))
_PUNCTUATION_ONLY_TABLE = bytes(
    byte if byte in _PUNCTUATION else 32 for byte in range(256)
)

# Sentinel for a word that repeats the previous one. It contains a space, so it cannot be a real word.
_REPEATED_WORD_HASH = hash_words([b"same again"])[0]

# Roughly the feature value of a common word. A larger value would let the last few training examples shift every score.
_BIAS_VALUE = 0.2


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings for the quality classifier.

    Attributes:
        max_examples: Maximum number of labeled documents to train on, sampled by a hash of their ids.
        epochs: Number of passes over the training examples.
        ngram_words: Maximum n-gram length, in words.
        hash_bits: The model has ``2 ** hash_bits`` weights plus a bias. This bounds the broadcast size for scoring.
        alpha, beta: The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)).
        l1, l2: Regularization strengths. L1 keeps the weights of rare n-grams at zero.
    """

    max_examples: int = 20_000
    epochs: int = 3
    ngram_words: int = 2
    hash_bits: int = 20
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. The last element of ``weights`` is the bias."""

    weights: np.ndarray
    training: QualityTrainingConfig

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row as a ``doc`` struct with its ``score``, the probability of label 1 given only its full text.

        Scoring needs no shuffle. Null or empty texts have no n-grams and are scored from the bias alone. Every row is
        scored, including duplicates and rows with null ids. Empty input returns no rows.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        config = self.training

        def score_slice(batch: pa.RecordBatch) -> Sequence:
            vectors = (
                extract_text_features(text, config)
                for text in _to_bytes(batch["doc"].field("text"))
            )
            return batch["doc"], [
                _predict_probability(broadcast_weights.value[indices], values)
                for indices, values in vectors
            ]

        nested_df = nest_documents(docs)
        return map_arrow_slices(
            nested_df,
            score_slice,
            StructType([nested_df.schema["doc"]]).add("score", "double"),
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score at least ``threshold``, preserving all columns."""
        return self.score(docs).filter(col("score") >= threshold).select("doc.*")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Executors convert a bounded sample to sparse vectors. These stream to the driver one partition at a time for the
    sequential updates, in an order that is independent of partitioning.

    Null ids, null labels and labels without a matching document are skipped. Multiple labels for an id are averaged,
    and documents are deduplicated by id. With no training examples, every score is 0.5. Other columns are ignored.
    """
    sample_df = stage(
        labels.select(doc_id(), "label")
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .withColumn("turn", xxhash64("doc_id"))
        .orderBy("turn")
        .limit(config.max_examples)
    )

    def vectorize(batch: pa.RecordBatch) -> Sequence:
        vectors = [
            extract_text_features(text, config) for text in _to_bytes(batch["text"])
        ]
        indices, values = (
            [array.tobytes() for array in arrays]
            for arrays in zip(*vectors, strict=True)
        )
        return batch["turn"], batch["label"], indices, values

    labeled_df = docs.select(doc_id(), text_or_empty().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    texts = labeled_df.groupBy("turn", "label").agg(F.max("text").alias("text"))
    vectors_df = stage(
        map_arrow_slices(
            texts, vectorize, "turn long, label double, slots binary, values binary"
        )
    )
    sorted_df = vectors_df.orderBy("turn")
    examples = (
        (np.frombuffer(indices, np.int32), np.frombuffer(values, np.float32), label)
        for _ in range(config.epochs)
        for _, label, indices, values in sorted_df.toLocalIterator(
            prefetchPartitions=True
        )
    )
    return QualityModel(train_ftrl(examples, config), config)


def extract_text_features(
    text: bytes, config: QualityTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a text to a sparse vector of distinct feature indices and their values, with the bias last.

    Terms are word n-grams and runs of punctuation. A word that repeats the previous one is replaced with a sentinel, so
    repetition is detected regardless of the word. Each value is the square root of the feature's relative term frequency,
    which gives the term features unit L2 norm for texts of any length.
    """
    word_hashes = hash_words(text.translate(_WORDS_ONLY_TABLE).split())
    word_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEATED_WORD_HASH
    punctuation_hashes = hash_words(text.translate(_PUNCTUATION_ONLY_TABLE).split())
    terms = np.concatenate(
        [
            punctuation_hashes,
            *(hash_ngrams(word_hashes, n) for n in range(1, config.ngram_words + 1)),
        ]
    )
    indices, counts = np.unique(
        (terms >> np.uint64(64 - config.hash_bits)).astype(np.int32), return_counts=True
    )
    values = np.sqrt(counts / max(len(terms), 1))
    return np.append(indices, np.int32(1 << config.hash_bits)), np.append(
        values, _BIAS_VALUE
    ).astype(np.float32)


def train_ftrl(
    examples: Iterable[tuple[np.ndarray, np.ndarray, float]],
    config: QualityTrainingConfig,
) -> np.ndarray:
    """Apply one FTRL-Proximal update per (indices, values, label) example and return the final weights."""
    z_sums, squared_grad_sums = np.zeros((2, (1 << config.hash_bits) + 1))

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -config.l1, config.l1) - z
        return soft_thresholded / (
            (config.beta + np.sqrt(n)) / config.alpha + config.l2
        )

    for indices, values, label in examples:
        z, n = z_sums[indices], squared_grad_sums[indices]
        weights = compute_weights(z, n)
        gradient = (_predict_probability(weights, values) - label) * values.astype(
            np.float64
        )
        squared_grad_sums[indices] = new_n = n + gradient**2
        z_sums[indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / config.alpha * weights
        )
    return compute_weights(z_sums, squared_grad_sums).astype(np.float32)


def _predict_probability(weights: np.ndarray, values: np.ndarray) -> float:
    """Return the sigmoid of the dot product, computed with tanh to avoid overflow."""
    return float(0.5 + 0.5 * np.tanh(0.5 * (weights * values).sum(dtype=np.float64)))


def _to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()
