"""Generate candidate PII spans and extract their format and context features.

The generators overlap and favor recall. Their regex quantifiers are possessive or bounded, and matches begin only at the
start of a run of matching characters, so matching takes linear time and constant stack space for any text or match length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from stillwell.llm.columns import contains_any, let, prefix_sums

PII_KINDS = ("email", "ip", "card", "phone")

# Number of context characters on each side of a span.
CONTEXT_CHARS = 28

# English, German, French and Spanish keywords that indicate each kind of PII, followed by those for non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|mailto|write|contact|kontakt|courriel|correo",
    "ip": "ip|ipv[46]|host|server|client|proxy|login|serveur|servidor",
    "card": "card|visa|mastercard|amex|credit|debit|kreditkarte|karte|carte|tarjeta",
    "phone": "tel|phone|telephone|call|mobile|cell|fax|whatsapp|telefon|handy|mobil|tél|téléphone|teléfono|móvil",
}
NON_PII_KEYWORDS = (
    "order|invoice|ticket|tracking|serial|part|item|sku|isbn|ean|ref|id|version|build|patent|page|total|"
    "bestellung|rechnung|artikel|commande|facture|pedido|factura"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of ``pattern``.

    Attributes:
        signs: Prefilter substrings. Every match contains one of them, or a digit if none are given. Documents that
            fail this check are not scanned.
        proof: Validator that returns true if a match is definitely PII, regardless of the model's score.
    """

    kind: str
    pattern: str
    signs: tuple[str, ...] = ()
    proof: Callable[[Column], Column] = lambda value: lit(False)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    return call_function("luhn_check", _extract_digits(value))


def _is_ipv4(value: Column) -> Column:
    return value.rlike(
        r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.|\z)){4}\z"
    )


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_ANY_MAILBOX = r"[\p{L}\p{N}._%+-]"
_ANY_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| at | AT )"
_DOT = r"(?: ?[\[(](?:dot|DOT|\.)[\])] ?| dot | DOT |\.)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        signs=("@",),
        proof=lambda value: lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", proof=_is_ipv4),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        proof=lambda value: length(_extract_digits(value)).between(16, 19)
        & _passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        ("+",),
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_ANY_MAILBOX}){_ANY_MAILBOX}++@{_ANY_LABEL}(?:{_DOT}{_ANY_LABEL})++",
        signs=("@",),
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_ANY_MAILBOX}){_ANY_MAILBOX}++{_AT}{_ANY_LABEL}(?:{_DOT}{_ANY_LABEL})++",
        signs=("[", "(", " dot ", " DOT "),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]{1,3}+(?:\[?\.\]?[0-9]{1,3}+){3}(?![0-9])",
        signs=("[.]",),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){1,6}:[0-9A-Fa-f]{1,4}+(?!\w)",
        signs=(":",),
    ),
    CandidateGenerator(
        "card",
        r"(?<!\d)\d{4}(?:\d{9,15}+|[ .-]\d{6}[ .-]\d{4,5}|(?:[ .-]\d{4}){3})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<!\d)(?:\+\d{1,3}[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator("phone", r"(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){5,}+"),
)


def candidates(text: Column) -> Column:
    """Return an array of all generators' spans: structs of ``kind``, ``start``, ``end``, ``proven`` and ``features``."""

    def run_generators(has_digit: Column) -> Column:
        match_arrays = []
        for generator_index, generator in enumerate(CANDIDATE_GENERATORS):
            may_match = (
                contains_any(text, generator.signs) if generator.signs else has_digit
            )
            match_arrays.append(
                when(
                    may_match, _find_matches(text, generator_index, generator)
                ).otherwise(array())
            )
        return concat(*match_arrays)

    def to_candidate(match: Column) -> Column:
        span_fields = [
            match[name].alias(name) for name in ("kind", "start", "end", "proven")
        ]
        return struct(*span_fields, _extract_features(match).alias("features"))

    return transform(let(text.rlike("[0-9]"), run_generators), to_candidate)


def _find_matches(
    text: Column, generator_index: int, generator: CandidateGenerator
) -> Column:
    """Find a generator's matches. Offsets and context come from the gaps between them, to avoid indexing into the text."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return struct(
                lit(generator.kind).alias("kind"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                generator.proof(values[index]).alias("proven"),
                lit(generator_index).alias("generator"),
                values[index].alias("value"),
                substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[index + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        strides = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(prefix_sums(strides), build_match)

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(
            split(text, generator.pattern), lambda gaps: build_matches(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(
        regexp_extract_all(text, lit(generator.pattern), 0), build_matches_or_empty
    )


def _extract_features(match: Column) -> Column:
    """Return a match's feature vector as integers from 0 to 63."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def follows_keyword(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^\n0-9]*\z")

    def match_length(pattern: str) -> Column:
        return length(regexp_extract(value, pattern, 0))

    source_features = [
        match["generator"] == index for index in range(len(CANDIDATE_GENERATORS))
    ]
    source_features += [match["kind"] == kind for kind in PII_KINDS]
    format_features = [
        length(value),
        *[
            regexp_count(value, lit(pattern))
            for pattern in (
                "[0-9]",
                "[0-9]+",
                r"\p{L}",
                " ",
                r"\.",
                "-",
                "/",
                ":",
                "::",
            )
        ],
        value.rlike(r"[(\[+]"),
        match_length("[0-9]+"),
        match_length(r"(?<![0-9])[0-9]++\z"),
        coalesce(regexp_substr(value, lit("[0-9]")).cast("int"), lit(10)),
        _passes_luhn(value),
        value.rlike(
            r"\A(?:(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d)(?!\d)"
        ),
        value.rlike(r"\A[1-9]\d{0,2}(?:[ .]\d{3})++\z"),
        value.rlike(r"\W\p{L}{2,6}\z"),
    ]
    context_features = [
        coalesce(
            *[
                when(match["kind"] == kind, follows_keyword(keywords))
                for kind, keywords in CONTEXT_KEYWORDS.items()
            ]
        ),
        follows_keyword(NON_PII_KEYWORDS),
        before.rlike(r"(?<![$€£])[$€£] ?\z")
        | after.rlike(r"\A ?(?:[$€£%](?![$%])|(?:EUR|USD|km|kg|ms|bytes)\b)"),
        before.rlike(r"(?:[\p{L}_]|\w[.:/-])\z"),
        after.rlike(r"\A(?:[\p{L}_]|[.,:/-]\w)"),
    ]
    return array(
        *[
            least(feature.cast("int"), lit(63))
            for feature in (*source_features, *format_features, *context_features)
        ]
    )
