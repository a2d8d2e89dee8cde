"""Synthetic PII training data for use when no annotated corpus is available. All values are randomly generated.

Real annotations cannot be shipped because they contain PII. Each template appears both with and without a preceding
keyword, so the model learns which formats are unambiguous and which depend on context.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from stillwell.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

# Alphabet for each template placeholder. A trailing ! becomes a valid Luhn check digit and a trailing ? an invalid one.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "^": "éöñçü",
    "*": "0123456789abcdef",
}

# Templates that are PII even without a context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~.~~~~~@~~~~~.com|~~##@~~~~#.~~~~~~~.org|~^~~.~~~##@~~~~#.~~~~~.de|~~~~@~^~~~.fr|"
        "~~~~ [at] ~~~~~ [dot] org|~~~.~~~~(at)~~~~.com|~~~~~ at ~~~~~~ dot com|~~~#[at]~~~~~[.]net|~~~~@~~~~~[.]com|"
        "~~~.~~ at ~~~~ dot co dot uk"
    ),
    "ip": (
        "1##.%#.#.1##|%#.#.#.#|1##[.]%#[.]#[.]%#|%#.1##.1##[.]#|2001:***:****::*:****|fe80::****:****:****:****|"
        "2***:***::*|2***:****:****:****:****:****:****:****|2a0*:***:*:**:****:***:****:****"
    ),
    "card": (
        "#### #### #### ###!|####-####-####-###!|####.####.####.###!|###############!|37## ###### ####!|"
        "34##-######-####!|37############!|34############!|36## ###### ###!"
    ),
    "phone": (
        "+%# ### #######|+1 (###) ###-####|+1 ### ### ####|(###) ###-####|%##-###-####|%##.###.####|1-8##-###-####|"
        "0% ## ## ## ##|0%.##.##.##.##|(0%#) #### ####|(0%##) ######|0%# #### ####"
    ),
}

# Templates that are PII only after a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": "~~~~ at ~~~~~~.com|~~~~~~~ at ~~~~.org",
    "card": "#### #### #### ###?|####-####-####-###?|###############?|4###########!",
    "phone": (
        "##########|0##########|%########|%#######|%##-####|%## ### ###|%## ### ####|%## ## ## ##|0%# #######|"
        "0%##/######"
    ),
}

# Dates, times, versions, amounts, coordinates, hashes and other numbers that resemble PII.
_HARD_NEGATIVE_TEMPLATES = (
    "20##-0%-1#|1#.0%.19##|0%/2#/20##|20##-1#-0% 1#:2#|1#:3#:4#|#:0#:5#|19##-20##|19## 19## 20##|20##0%1#|"
    "**:**:**:**:**:**|**:**:**:**:**:**:**:**|***::***|#.#.%###.%#|1#.0.%####.###|%##.%##.9##.###|#.##.###|"
    "978-#-##-######-#|978##########|#-###-#####-#|%.###.###|% ### ###|%# ### ### ###|%#####.##|%#.######|0.#########|"
    "%#####|%######|1############|1##############|1################|####################|# # # # # # #|"
    "## ## ## ## ## ##|### ### ### ### ### ###|%##-%##|%####-####|+% ###|+#.####|+%#.###|"
    "****************************************|********-****-****-****-************|~~##########|%#.# %#.# %#.#|"
    "~~~~ at #.##|~~~~~@#.#.~^#"
)

_ADJACENT_PII_TEMPLATES = (
    "card|###############!",
    "card|#### #### #### ###!",
    "ip|1##.%#.#.1##",
    "phone|+1 (###) ###-####",
)
_KEYWORD_SEPARATORS = (
    " ",
    ": ",
    ". ",
    " no. ",
    " number is ",
    " me at ",
    " # ",
    "=",
    " (",
    ":\t",
)
_NEUTRAL_PREFIXES = (
    "~~~ ",
    "~~~~~~, ",
    "~~~~.\n",
    "~~ (",
    "~~~~: ",
    "~~~ | ",
    "~~~~!! ",
    "~~~~ at ",
    '"',
)
_SUFFIXES = (" ~~~", " ~~~~~~", ", ~~", ". ~~~", ".\n", ") ~~", " | ", "!! ", '"', "")


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 12_000
) -> DataFrame:
    """Generate ``num_rows`` deterministic rows of ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``)."""
    prefixes = {
        kind: _keyword_prefix(keywords) for kind, keywords in CONTEXT_KEYWORDS.items()
    }
    prefixes |= {
        "other": _keyword_prefix(NON_PII_KEYWORDS),
        "plain": _random_choice(_NEUTRAL_PREFIXES, "lead"),
    }
    case = split(
        _random_choice(["|".join(case) for case in _iter_template_cases()], "case"),
        r"\|",
    )
    prefix = coalesce(
        *[when(case[2] == prefix_type, expr) for prefix_type, expr in prefixes.items()]
    )
    # Some values are directly followed by another, as in a table or data dump, where the permissive patterns overmatch.
    adjacent = split(
        _random_choice(
            [*_ADJACENT_PII_TEMPLATES, *["|"] * 2 * len(_ADJACENT_PII_TEMPLATES)],
            "neighbor",
        ),
        r"\|",
    )
    parts_df = spark.range(num_rows).select(
        "id",
        case[0].alias("kind"),
        when(case[0] != "", adjacent[0]).otherwise("").alias("next_kind"),
        _fill_placeholders(
            concat(
                _random_choice(("", "~~~~~ ", "~~ ~~~~~~~ ~~~ "), "opening"), prefix
            ),
            "before",
        ).alias("before"),
        _fill_placeholders(case[1], "value").alias("value"),
        _fill_placeholders(adjacent[1], "next").alias("next_value"),
        _fill_placeholders(_random_choice(_SUFFIXES, "trail"), "after").alias("after"),
    )

    def build_span(kind_col: str, start: Column, value_col: str) -> Column:
        return struct(
            col(kind_col).alias("kind"),
            start.alias("start"),
            (start + length(value_col)).alias("end"),
        )

    start = length("before")
    next_value = when(col("next_kind") != "", _with_check_digit(col("next_value")))
    spans = array(
        build_span("kind", start, "value"),
        build_span("next_kind", start + length("value") + 1, "next_value"),
    )
    return parts_df.select(
        concat(
            "before",
            concat_ws(" ", _with_check_digit(col("value")), next_value),
            "after",
        ).alias("text"),
        F.filter(spans, lambda span: span["kind"] != "").alias("spans"),
    )


def _iter_template_cases() -> Iterator[tuple[str, str, str]]:
    """Yield (kind, template, prefix type) for each template and prefix type. The kind is empty for negative examples."""
    for kind, templates in _UNAMBIGUOUS_TEMPLATES.items():
        for template in templates.split("|"):
            resembles_id = kind == "phone" and not template.startswith(("+", "("))
            yield from [
                (kind, template, kind),
                (kind, template, "plain"),
                ("" if resembles_id else kind, template, "other"),
            ]
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        for template in templates.split("|"):
            yield from [
                (kind, template, kind),
                ("", template, "plain"),
                ("", template, "other"),
            ]
    for template, keyword_kind in zip(
        _HARD_NEGATIVE_TEMPLATES.split("|"), cycle(CONTEXT_KEYWORDS)
    ):
        yield from [
            ("", template, keyword_kind),
            ("", template, "plain"),
            ("", template, "other"),
        ]


def _random_index(num_choices: int | Column, *salts: str | Column) -> Column:
    return pmod(xxhash64("id", *map(lit, salts)), lit(num_choices)).cast("int")


def _random_choice(choices: Sequence[str], salt: str) -> Column:
    return split(lit("\0".join(choices)), "\0")[_random_index(len(choices), salt)]


def _keyword_prefix(keywords: str) -> Column:
    return concat(
        _random_choice([word for word in keywords.split("|") if word.isalpha()], "cue"),
        _random_choice(_KEYWORD_SEPARATORS, "link"),
    )


def _fill_placeholders(template: Column, salt: str) -> Column:
    alphabets = create_map(
        *[lit(part) for entry in _PLACEHOLDER_ALPHABETS.items() for part in entry]
    )

    def fill_char(char: Column, index: Column) -> Column:
        alphabet = alphabets[char]
        return coalesce(
            substring(
                alphabet, _random_index(length(alphabet), salt, index) + 1, lit(1)
            ),
            char,
        )

    return array_join(transform(split(template, ""), fill_char), "")


def _with_check_digit(value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    check_digits = F.filter(
        lit(list(range(10))),
        lambda digit: call_function("luhn_check", concat(digits, digit)),
    )
    valid_digit = check_digits[0]
    invalid_digit = (check_digits[0] + 1 + _random_index(9, "slip")) % 10
    return replace(
        replace(value, lit("!"), valid_digit.cast("string")),
        lit("?"),
        invalid_digit.cast("string"),
    )
