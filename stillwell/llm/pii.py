"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns generate overlapping candidate spans. Candidates that pass strict format validation are always reported.
Boosted trees classify the rest, such as local phone numbers or obfuscated addresses, using format and context features.
Detection is a single expression per document, so it scans the texts once and needs no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    create_map,
    exists,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stillwell.llm.boosting import (
    BoostingConfig,
    TreeEnsemble,
    TrainingExamples,
    train_boosted_trees,
)
from stillwell.llm.columns import (
    nest_documents,
    doc_id,
    let,
    prefix_scan,
    text_or_empty,
    text_outside_spans,
    unnest_with_text,
)
from stillwell.llm.pii_candidates import PII_KINDS, candidates

# One in this many annotated texts is held out from training and used for calibration.
CALIBRATION_SHARE = 4


@dataclass(frozen=True)
class PiiTrainingConfig:
    """Training settings for the PII model.

    Attributes:
        max_examples: Maximum number of candidate spans to use, sampled by hash.
        precision: Target precision. Each kind uses the lowest threshold that reaches it on the held-out spans.
    """

    max_examples: int = 50_000
    precision: float = 0.99
    boosting: BoostingConfig = BoostingConfig()


@dataclass(frozen=True)
class PiiModel:
    """A calibrated tree ensemble with per-kind probability thresholds above which a candidate is classified as PII."""

    ensemble: TreeEnsemble
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans``: structs of ``kind``, ``start``, ``end``, ``proven`` and ``probability``.

        Offsets are zero-based code point positions with an exclusive end. Spans are sorted in ``PII_KINDS`` order, then
        by start. They may overlap, but a span that is not ``proven`` is dropped if another span contains it.

        Null or empty texts have no spans, long texts are not truncated, and empty input returns no rows. Each input row
        produces one output row from its own text, including duplicates and rows with null ids. Other columns are ignored.
        """
        return self._with_spans(
            docs.select(doc_id(), text_or_empty().alias("text"))
        ).select("doc_id", "spans")

    def redact(self, docs: DataFrame, placeholder: str = "[PII]") -> DataFrame:
        """Replace each span reported by :meth:`find` with ``placeholder``, preserving all rows and columns.

        Overlapping spans share one placeholder. Documents without spans, including those with null text, are unchanged.
        """
        text, spans = col("doc.text"), col("spans")
        redacted = array_join(
            text_outside_spans(text, spans["start"], spans["end"]), placeholder
        )
        spans_df = self._with_spans(nest_documents(docs, text_or_empty().alias("text")))
        return unnest_with_text(
            spans_df, when(size(spans) > 0, redacted).otherwise(text)
        )

    def _with_spans(self, texts: DataFrame) -> DataFrame:
        probability_sql = (
            f"if(one.proven, 1D, {self.ensemble.sql('one.features')}) AS probability"
        )
        fields_sql = ", ".join(
            f"one.{name} AS {name}" for name in ("kind", "start", "end", "proven")
        )
        scored = expr(
            f"transform(candidates, one -> struct({fields_sql}, {probability_sql}))"
        )
        thresholds = create_map(
            *[lit(part) for entry in self.thresholds.items() for part in entry]
        )
        accepted = F.filter(
            scored,
            lambda span: span["proven"]
            | (span["probability"] > thresholds[span["kind"]]),
        )
        return texts.withColumn("candidates", candidates(col("text"))).withColumn(
            "spans", _drop_nested_spans(accepted)
        )


def train_pii_model(
    annotated_df: DataFrame, config: PiiTrainingConfig = PiiTrainingConfig()
) -> PiiModel:
    """Train a PII model on rows of ``text`` and ground-truth ``spans`` (structs of ``kind``, ``start`` and ``end``).

    A candidate is labeled positive if it exactly matches a ground-truth span. Null texts produce no candidates, and null
    ``spans`` are treated as empty. If there are no candidates, the model reports only ``proven`` spans.
    """

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == col("kind"))
            & (span["start"] == col("start"))
            & (span["end"] == col("end"))
        )

    texts = annotated_df.select(text_or_empty().alias("text"), "spans")
    candidates_df = texts.select(
        "spans", xxhash64("text").alias("lot"), inline_outer(candidates(col("text")))
    )
    labeled_df = candidates_df.dropna(subset="kind").select(
        xxhash64("lot", "start", "features").alias("draw"),
        (pmod("lot", lit(CALIBRATION_SHARE)) == 0).alias("held_out"),
        "kind",
        "features",
        exists("spans", matches_candidate).eqNullSafe(True).cast("int").alias("label"),
    )
    sample_df = (
        labeled_df.orderBy(labeled_df.columns).limit(config.max_examples).drop("draw")
    )
    if not (rows := sorted(sample_df.groupBy(sample_df.columns).count().collect())):
        return PiiModel(TreeEnsemble((0.0,)), dict.fromkeys(PII_KINDS, 1.0))

    held_out, kinds, *columns = map(np.array, zip(*rows, strict=True))
    examples = TrainingExamples(*columns)
    ensemble = train_boosted_trees(examples[~held_out], config.boosting).calibrated(
        examples[held_out]
    )
    thresholds = {
        kind: ensemble.threshold(examples[held_out & (kinds == kind)], config.precision)
        for kind in PII_KINDS
    }
    return PiiModel(ensemble, thresholds)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop unproven spans contained in another span. Sorted by start, these do not exceed the running maximum end."""

    def sort_by(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
        return sort_array(
            transform(
                spans, lambda span: struct(array(*key_fn(span)), span.alias("span"))
            )
        )["span"]

    def drop_contained(sorted_spans: Column) -> Column:
        def should_keep(span: Column, index: Column, max_ends: Column) -> Column:
            return span["proven"] | (
                span["end"] > coalesce(get(max_ends, index - 1), lit(0))
            )

        running_max = prefix_scan(sorted_spans["end"], greatest)
        return let(
            running_max,
            lambda max_ends: F.filter(
                sorted_spans, lambda span, index: should_keep(span, index, max_ends)
            ),
        )

    retained = let(
        sort_by(
            spans,
            lambda span: [span["start"], -span["end"], (~span["proven"]).cast("int")],
        ),
        drop_contained,
    )
    kinds = lit(list(PII_KINDS))
    return sort_by(
        retained,
        lambda span: [array_position(kinds, span["kind"]), span["start"], span["end"]],
    )
