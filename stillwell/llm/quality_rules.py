"""Document-level quality rules, and host-level filtering based on each host's failure rate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
)

from stillwell.llm.columns import WORD_PATTERN, doc_id, let, text_or_empty
from stillwell.llm.staging import stage
from stillwell.operators.joins import join_lookup

_SYMBOL_PATTERN = r"[#*$%&|<>]+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and hosts.

    Attributes:
        min_words: Documents with fewer words fail.
        window: Length in words of the n-grams used to detect repetition within a text.
        max_repeat_percent: Documents with a higher percentage of their words in repeated n-grams fail.
        max_host_failure_rate: Hosts with a higher smoothed failure rate have all their documents rejected.
        max_prior_weight: Maximum weight of the prior, in documents, no matter how similar the hosts' rates are.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_host_failure_rate: float = 0.5
    max_prior_weight: float = 1000.0


def apply_quality_rules(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Mark documents as ``kept`` if they pass the rules and their ``host`` (a domain or other source) is not rejected.

    Texts are scanned once and never shuffled. Host counts use partial aggregation, so they tolerate any amount of skew
    across hosts.

    Null or empty texts have no words and fail. Documents with a null host are checked against the document rules only.
    Each input row produces one output row and counts toward its host, including duplicates and rows with null ids. Rates
    equal to a limit pass. Long texts are not truncated. Other columns are ignored, and empty input returns no rows.

    Returns:
        The columns of :func:`compute_document_metrics`, plus ``host_failure_rate``, ``host_rejected`` and ``kept``.
    """
    metrics_df = stage(compute_document_metrics(docs, host, rules))
    verdicts_df = compute_host_verdicts(metrics_df, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined_df = join_lookup(metrics_df, verdicts_df, ["host"], "left").fillna(
        False, ["host_rejected"]
    )
    is_kept = ~col("base_failed") & ~col("host_rejected")
    return joined_df.select(
        *metrics_df.columns, "host_failure_rate", "host_rejected", is_kept.alias("kept")
    )


def compute_document_metrics(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``host``, five counts over the full text, and ``base_failed``.

    The counts cover words, code points in words, markup-like symbols, lines that contain a word and duplicate an
    earlier line, and words in repeated n-grams.
    """
    text, words = col("text"), col("words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": length(text) - length(regexp_replace(text, _SYMBOL_PATTERN, "")),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_words_in_repeated_ngrams(words, rules.window),
    }
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        docs.select(
            doc_id(), host.cast("string").alias("host"), text_or_empty().alias("text")
        )
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .select(
            "doc_id",
            "host",
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )
        .withColumn("base_failed", too_short | too_repetitive)
    )


def compute_host_verdicts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's ``documents``, ``failures``, posterior mean ``host_failure_rate`` and ``host_rejected``.

    The prior shrinks the rate of a host with few documents toward the mean across hosts, so a couple of bad pages do
    not get it rejected.
    """
    host_counts = stage(
        metrics_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if("base_failed").alias("failures"))
    )
    prior_mean, prior_weight = fit_beta_prior(host_counts, rules.max_prior_weight)
    rate = (col("failures") + prior_mean * prior_weight) / (
        col("documents") + prior_weight
    )
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def fit_beta_prior(host_counts: DataFrame, max_weight: float) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments and return its mean and weight (alpha + beta).

    Hosts are weighted equally so that a very large one does not dominate the prior. The variance of the observed rates is
    ``mean * (1 - mean) * (noise + (1 - noise) / (weight + 1))``, where ``noise`` is the average of 1 / documents.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = host_counts.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    if not variance or noise == 1:
        return mean or 0.0, max_weight
    overdispersion = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, max(1 / max(overdispersion, 1 / (max_weight + 1)) - 1, 0.0)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_ngrams(words: Column, n: int) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent; most texts have none and skip the sort."""

    def build_ngrams(tokens: Column) -> Column:
        starts = sequence(lit(1), size(tokens) - n + 1)
        return transform(
            starts, lambda start: concat_ws(" ", F.slice(tokens, start, n))
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, index - 1)["words"],
                get(sorted_ngrams, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, index: least(start - get(starts, index - 1), lit(n))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("words"), start.alias("start")),
        )
        return when(
            _count_duplicates(ngrams) > 0,
            let(let(sort_array(indexed), find_repeated_starts), count_covered),
        ).otherwise(0)

    return when(
        size(words) > n, let(let(words, build_ngrams), count_repeated)
    ).otherwise(0)
