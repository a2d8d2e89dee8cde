"""Credential detection in text, including credentials that are only recognizable from a combination of parts.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are conclusive on their own
and are always reported. Weak matches, such as a user name or a short password, are reported only when a complementary
part occurs nearby in the same paragraph.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stillwell.llm.bloom import BloomLookup
from stillwell.llm.columns import (
    nest_documents,
    contains_any,
    doc_key,
    let,
    prefix_sums,
    text_or_empty,
    text_outside_spans,
    unnest_with_text,
)
from stillwell.llm.staging import stage

# Maximum distance, in code points, between the values of two parts of the same credential.
MAX_PAIR_DISTANCE = 200

_POSITION_FIELDS = ("start", "value_start", "end")
_PARAGRAPH_BREAK = r"\n[\x20\t\r]*\n"
_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]+"
_HOST = r"[A-Za-z0-9.-]++(?::[0-9]+)?"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)" + _ASSIGNMENT_OPERATOR
_ASSIGNMENT_SIGNS = (":", "=")

# Matches the start of a word, including inside ``db_pass`` or ``dbPass``. Needed because short names such as ``pass``
# are suffixes of many ordinary words.
_WORD_START = r"(?:(?<![A-Za-zÀ-ɏ])|(?<=[a-z])(?=[A-Z]))"

# Matches a value up to its closing quote, or otherwise up to whitespace or the name of the next secret.
_FULL_VALUE = (
    rf"""(?:(?<=")(?:(?!{_SECRET_NAME})[^"\n])++(?=")|(?<=')(?:(?!{_SECRET_NAME})[^'\n])++(?=')"""
    rf"""|(?=[^\s"'])(?:{_VALUE}+)?(?:(?!{_SECRET_NAME})[^\s"'])*+)"""
)


@dataclass(frozen=True)
class Part:
    """Pattern for one kind of credential part: a ``value`` regex with an optional ``lead`` prefix, such as a key name.

    Leftmost non-overlapping matches are extracted first, then filtered to those whose value matches ``condition``.
    The regexes must not contain capturing groups. ``signs`` is an optional prefilter: every match must contain one of
    these substrings, and texts that contain none of them are skipped.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint"]
    value: str
    lead: str = ""
    condition: str = ""
    weak: bool = False
    signs: tuple[str, ...] = ("",)


def _weak_assignment_pattern(
    kind: str, role: str, value_regex: str, key_regex: str
) -> Part:
    """Build a weak pattern for a value assigned to a key that matches ``key_regex``."""
    return Part(
        kind,
        role,
        value_regex,
        f"{_WORD_START}(?i:{key_regex}){_ASSIGNMENT_OPERATOR}",
        weak=True,
        signs=_ASSIGNMENT_SIGNS,
    )


STRONG_PATTERNS = (
    Part(
        "assign",
        "secret",
        _VALUE,
        lead=_SECRET_NAME,
        condition=r"^.{6}",
        signs=_ASSIGNMENT_SIGNS,
    ),
    Part("access", "identifier", r"AKIA[A-Z0-9]{16,}", signs=("AKIA",)),
    Part("hex", "secret", r"[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    Part(
        "short",
        "secret",
        _VALUE,
        lead=_SECRET_NAME,
        condition=r"^.{1,5}$",
        weak=True,
        signs=_ASSIGNMENT_SIGNS,
    ),
    _weak_assignment_pattern(
        "pass", "secret", _VALUE, "pwd|pass|passphrase|access_?key"
    ),
    Part(
        "random",
        "secret",
        r"[A-Za-z0-9+/]{32,}={0,2}",
        condition=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    _weak_assignment_pattern(
        "user",
        "identifier",
        r"[A-Za-z0-9_.@+-]+",
        "user(?:_?name|_?id)?|login|account|client_?id",
    ),
    Part(
        "login",
        "secret",
        r"[^\s/:@]++:[^\s/@]++(?=@)",
        lead="://",
        weak=True,
        signs=("://",),
    ),
    Part(
        "url", "endpoint", _HOST, lead=r"://(?:[^\s/@]++@)?", weak=True, signs=("://",)
    ),
    _weak_assignment_pattern(
        "host", "endpoint", _HOST + "(?!://)", "host(?:name)?|server|endpoint"
    ),
)
PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# Passwords can contain any character, so redaction must not stop at the first special character.
FULL_VALUE_PATTERNS = tuple(
    replace(pattern, value=_FULL_VALUE) if pattern.value == _VALUE else pattern
    for pattern in PATTERNS
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[Part] = PATTERNS,
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``spans``: structs of ``start``, ``value_start``, ``end``, ``kind`` and ``weak``.

    A span covers the full match: the prefix followed by the value. Offsets are zero-based code points, with an
    exclusive end. Spans are sorted by start, then by the order of ``patterns``; spans of different kinds may overlap.
    The texts are read once, and only the match offsets are shuffled.

    Null or empty text has no spans. Each input row produces one output row based on its own text, including duplicate
    rows and rows with a null id. Very long texts are scanned in full. Other columns are ignored, and empty input
    returns no rows.
    """
    candidates = _find_candidates(docs, patterns)
    spans = BloomLookup(
        _select_reported_spans(candidates, max_distance), ["doc_key"]
    ).left_join(candidates.select("doc_key"))
    return spans.select("doc_key.doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    patterns: Sequence[Part] = FULL_VALUE_PATTERNS,
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Replace each value detected by :func:`find_secrets` with ``placeholder``, keeping all rows and columns.

    Overlapping values are merged into one placeholder. Documents with no spans, including those with null text, pass
    through unchanged and are not shuffled.
    """
    lookup = BloomLookup(
        _select_reported_spans(_find_candidates(docs, patterns), max_distance),
        ["doc_key"],
    )
    text, spans = col("doc.text"), col("spans")
    clean_segments = text_outside_spans(text, spans["value_start"], spans["end"])
    redacted = when(spans.isNull(), text).otherwise(
        array_join(clean_segments, placeholder)
    )
    return unnest_with_text(lookup.left_join(nest_documents(docs, doc_key())), redacted)


def _find_candidates(docs: DataFrame, patterns: Sequence[Part]) -> DataFrame:
    """Return one row per document with its pattern matches. Paragraphs are only detected if a match is weak."""
    text = col("text")

    def extract_spans(rank: int, pattern: Part) -> Column:
        metadata = {
            "rank": rank,
            "kind": pattern.kind,
            "is_secret": pattern.role == "secret",
            "weak": pattern.weak,
        }
        matches = F.filter(
            _extract_matches(text, pattern.lead, pattern.value),
            lambda match: match["value"].rlike(pattern.condition),
        )
        matches = when(contains_any(text, pattern.signs), matches).otherwise(array())
        metadata_cols = [lit(value).alias(name) for name, value in metadata.items()]
        return transform(
            matches,
            lambda match: struct(
                *[match[name].alias(name) for name in _POSITION_FIELDS], *metadata_cols
            ),
        )

    paragraph_breaks = when(
        exists("parts", lambda span: span["weak"]),
        _extract_matches(text, "", _PARAGRAPH_BREAK)["start"],
    )
    return stage(
        docs.select(doc_key(), text_or_empty().alias("text"))
        .withColumn(
            "parts",
            concat(
                *[extract_spans(rank, pattern) for rank, pattern in enumerate(patterns)]
            ),
        )
        .withColumn("breaks", paragraph_breaks)
        .select(
            "doc_key",
            _with_paragraph_scopes(col("parts"), coalesce("breaks", array())).alias(
                "parts"
            ),
        )
    )


def _extract_matches(text: Column, prefix_regex: str, value_regex: str) -> Column:
    """Extract each match's ``value`` and offsets, computed from the lengths of the matches and the gaps between them."""
    pattern = f"{prefix_regex}({value_regex})"

    def build_span(match: Column, end: Column) -> Column:
        offsets = end - length(match["whole"]), end - length(match["value"]), end
        return struct(
            match["value"].alias("value"),
            *[offset.alias(name) for offset, name in zip(offsets, _POSITION_FIELDS)],
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        full_matches = regexp_extract_all(text, lit(pattern), 0)
        ends = prefix_sums(
            zip_with(
                gaps,
                full_matches,
                lambda gap, full_match: length(gap) + length(full_match),
            )
        )
        matches = zip_with(
            full_matches,
            values,
            lambda full_match, value: struct(
                full_match.alias("whole"), value.alias("value")
            ),
        )
        return when(size(values) > 0, zip_with(matches, ends, build_span)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 1), add_offsets)


def _with_paragraph_scopes(spans: Column, paragraph_breaks: Column) -> Column:
    """Add a ``scope`` field to each span: the number of paragraph breaks before it."""
    events = concat(
        transform(
            spans, lambda span: struct(span["start"].alias("start"), span.alias("part"))
        ),
        transform(
            paragraph_breaks,
            lambda start: struct(start.alias("start"), lit(None).alias("part")),
        ),
    )

    def assign_scopes(sorted_spans: Column) -> Column:
        scopes = prefix_sums(
            transform(sorted_spans, lambda span: span.isNull().cast("int"))
        )
        return array_compact(
            zip_with(
                sorted_spans, scopes, lambda span, scope: span.withField("scope", scope)
            )
        )

    return let(sort_array(events)["part"], assign_scopes)


def _select_reported_spans(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Collect each document's ``spans``: all strong matches, plus weak ones with a complement within ``max_distance``.

    A secret complements an identifier or an endpoint. Documents with no spans are omitted. The range join is
    implemented as an equi-join on offset bins, so each match is compared only with its few neighbors, regardless of
    how many matches the paragraph contains.
    """
    matches = candidates.select("doc_key", inline("parts"))
    start, end = col("value_start"), col("end")

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin, last_bin = (
            floor(offset / (max_distance + 1))
            for offset in (start - margin, end + margin)
        )
        return df.withColumn("cell", explode(sequence(first_bin, last_bin)))

    distance = greatest(
        col("other.value_start") - col("own.end"),
        col("own.value_start") - col("other.end"),
    )
    join_conditions = [
        *(
            col(f"own.{name}") == col(f"other.{name}")
            for name in ("doc_key", "scope", "cell")
        ),
        col("own.is_secret") != col("other.is_secret"),
        distance.between(0, max_distance),
    ]
    weak_matches = explode_bins(matches.filter("weak"), max_distance).alias("own")
    paired_matches = weak_matches.join(
        explode_bins(matches, 0).hint("merge").alias("other"),
        join_conditions,
        "left_semi",
    ).drop("cell")
    spans = sort_array(
        collect_set(struct("start", "rank", "value_start", "end", "kind", "weak"))
    )
    output_spans = transform(spans, lambda span: span.dropFields("rank")).alias("spans")
    return stage(
        matches.filter(~col("weak"))
        .unionByName(paired_matches)
        .groupBy("doc_key")
        .agg(output_spans)
    )
