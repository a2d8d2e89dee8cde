"""Run the corpus operators with production settings on a directory of Parquet tables."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from stillwell.llm.columns import text_or_empty
from stillwell.llm.exact_dedup import exact_duplicates
from stillwell.llm.hard_negatives import mine_hard_negatives
from stillwell.llm.lexical_search import search_bm25
from stillwell.llm.line_dedup import remove_duplicate_lines
from stillwell.llm.near_dedup import near_duplicates
from stillwell.llm.packing import PackingConfig, pack_pieces
from stillwell.llm.piece_sampling import decode_pieces, sample_pieces
from stillwell.llm.pii import train_pii_model
from stillwell.llm.pii_candidates import PII_KINDS
from stillwell.llm.pii_examples import generate_synthetic_examples
from stillwell.llm.quality_classifier import QualityModel, train_quality_model
from stillwell.llm.quality_rules import apply_quality_rules
from stillwell.llm.secret_scan import STRONG_PATTERNS, find_secrets
from stillwell.llm.sharding import assign_shards, same_text, stored_size
from stillwell.llm.tokens import tokenize_into_chunks
from stillwell.llm.url_filter import UrlRule, classify_urls
from stillwell.sources.tables import table_location

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 24
PACKING_CONFIG = PackingConfig(tokens=4096, documents=4096)
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
ROWS_PER_ANCHOR = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(tokenizer_dir) / name)


def is_held_out() -> Column:
    """Return true for the 20% of documents held out from training to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on ``labels.quality``, excluding the held-out documents."""
    return train_quality_model(
        docs,
        labels.filter(~is_held_out()).select("doc_id", col("quality").alias("label")),
    )


def tokenize_for_packing(docs: DataFrame) -> DataFrame:
    return tokenize_into_chunks(
        docs,
        tokenizer_path(PACKING_TOKENIZER),
        PACKING_CONFIG.tokens,
        END_OF_DOCUMENT_ID,
        word_by_word=True,
    )


def apply_url_rules_to_pages(
    spark: SparkSession, data_dir: str, block_list: DataFrame
) -> DataFrame:
    """Classify each page using ``URL_RULES`` and a URL blocklist."""
    return classify_urls(read_table(spark, data_dir, "pages"), block_list, URL_RULES)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select("doc.doc_id", "text", "lines_removed")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = tokenize_for_packing(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), PACKING_CONFIG
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of ``NUM_SHARDS`` shards balanced by byte size, with identical texts in the same shard."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        same_text().alias("group"),
    )
    return assign_shards(manifest, NUM_SHARDS, col("group"), col("size")).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = (
        train_quality_classifier(docs, read_table(spark, data_dir, "labels"))
        .score(docs)
        .select("doc.doc_id", "score")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using ``source`` as the host."""
    results_df = apply_quality_rules(
        read_table(spark, data_dir, "documents"), col("source")
    )
    host_cols = ["host", "host_failure_rate", "host_rejected"]
    return results_df.select(*results_df.drop(*host_cols).columns, *host_cols)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of identical texts, in which the one with the largest id is kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def sample_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled piece ids, with a digest of the decoded text."""
    model_path = tokenizer_path(PIECE_MODEL)
    decoded_df = decode_pieces(
        sample_pieces(read_table(spark, data_dir, "documents"), model_path), model_path
    )
    n_pieces = array_size("ids").cast("long")
    return decoded_df.select(
        "doc_id",
        "ids",
        n_pieces.alias("n_pieces"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong secret matches, plus all spans as ``kind:start:end``."""
    spans_df = find_secrets(read_table(spark, data_dir, "documents"))
    return _summarize_spans(
        spans_df,
        [pattern.kind for pattern in STRONG_PATTERNS],
        lambda span: ~span["weak"],
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``proven`` PII spans, plus all spans as ``kind:start:end``."""
    spans_df = train_pii_model(generate_synthetic_examples(spark)).find(
        read_table(spark, data_dir, "documents")
    )
    return _summarize_spans(spans_df, PII_KINDS, lambda span: span["proven"])


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents that share 85% of their three-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each ``benchmark`` item, to detect benchmark contamination."""
    return search_bm25(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def mine_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`training_triplets` on the ``embeddings`` table."""
    return training_triplets(read_table(spark, data_dir, "embeddings"))


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives from all rows, using those whose ``vec_id`` is a multiple of ``ROWS_PER_ANCHOR`` as anchors."""
    return mine_hard_negatives(embeddings, col("vec_id") % ROWS_PER_ANCHOR == 0)


def _summarize_spans(
    spans_df: DataFrame, kinds: Sequence[str], is_confirmed: Callable[[Column], Column]
) -> DataFrame:
    confirmed_spans = F.filter("spans", is_confirmed)

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(confirmed_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(confirmed_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_kind, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
