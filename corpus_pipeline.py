"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of Parquet tables, and processes the full
output of the previous stage. All stages but the last preserve the input schema, including any extra columns. Every
stage processes very long texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stillwell.llm.line_dedup import drop_duplicate_lines_and_short_docs
from stillwell.llm.near_dedup import drop_near_duplicates
from stillwell.llm.packing import pack_pieces
from stillwell.llm.queries import (
    PACKING_CONFIG,
    QUALITY_THRESHOLD,
    train_quality_classifier,
    read_table,
    tokenize_for_packing,
)
from stillwell.llm.secret_scan import redact_secrets
from stillwell.llm.staging import stage

# Line deduplication often reduces a duplicate document to a few words. Documents reduced below this count are dropped.
MIN_REMAINING_WORDS = 20


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop the documents it rejects.

    Null text is scored as empty text. Duplicate rows and rows with a null id are each scored on their own text.
    """
    return train_quality_classifier(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_good(docs, QUALITY_THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line in each group of similar lines and drop documents that become too short as a result.

    Documents with no lines removed are always kept, even if null, empty or short. Null ids sort first, and duplicate
    rows produce identical results.
    """
    return drop_duplicate_lines_and_short_docs(docs, least_words=MIN_REMAINING_WORDS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Identical rows are reduced to one. Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No rows are dropped, and null or empty text is left unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a training sequence.

    Null or empty text yields one chunk containing only the end token. Duplicate rows and null ids are packed as usual.
    """
    return pack_pieces(tokenize_for_packing(docs), PACKING_CONFIG).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in intermediate_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)
