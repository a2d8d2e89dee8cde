"""Column expressions shared by the corpus operators."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

# Word delimiters: space and U+0009 to U+000D, the same six characters that ``bytes.split`` splits on.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def doc_key() -> Column:
    """Return a composite key that identifies and orders documents even when ids are null or duplicated."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether ``text`` contains any of ``substrings``. Much cheaper than a regex, so useful as a prefilter."""
    return reduce(or_, map(text.contains, substrings))


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array."""
    return prefix_scan(numbers, add)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive scan of an array, seeded with 0. The stride doubles each pass, so the cost is O(n log n)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def stride_exponents(values: Column) -> Column:
        return sequence(lit(0), log2(size(values) + 1).cast("int"))

    return let(
        numbers, lambda values: aggregate(stride_exponents(values), values, scan_step)
    )


def text_outside_spans(text: Column, starts: Column, ends: Column) -> Column:
    """Return the segments of ``text`` that are not covered by any span.

    With starts and ends sorted independently, each gap runs from the n-th end to the (n+1)-th start. The text is
    sliced as UTF-32, whose fixed width allows positions to be found without a scan.
    """
    gap_starts = array_prepend(sort_array(ends), 0)
    gap_ends = array_append(sort_array(starts), F.length(text))
    candidate_gaps = arrays_zip(gap_starts.alias("from"), gap_ends.alias("to"))
    gaps = F.filter(candidate_gaps, lambda gap: gap["from"] <= gap["to"])

    def extract_gaps(utf32: Column) -> Column:
        # Prepend a byte order mark so that the decoder does not strip one that is part of the text.
        parts = transform(
            gaps,
            lambda gap: substring(
                utf32, 4 * gap["from"] + 1, 4 * (gap["to"] - gap["from"])
            ),
        )
        return transform(
            parts, lambda part: decode(concat(lit(BOM_UTF32_BE), part), "UTF-32")
        )

    return let(encode(text, "UTF-32"), extract_gaps)


def nest_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``doc`` struct next to ``extra_cols``, avoiding collisions with temporary columns."""
    return docs.select(struct("*").alias("doc"), *extra_cols)


def unnest_with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct and replace its text. ``n_chars``, if present, is updated where the text changed."""
    doc = col("doc").withField("text", col("new_text"))
    doc_schema = docs.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length("new_text").cast(doc_schema["n_chars"].dataType)
        is_unchanged = col("new_text").eqNullSafe(col("doc.text"))
        doc = doc.withField(
            "n_chars", when(is_unchanged, col("doc.n_chars")).otherwise(length)
        )
    return (
        docs.select("doc", text.alias("new_text"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )
