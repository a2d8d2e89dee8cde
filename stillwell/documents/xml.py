"""Helpers for parsing response bodies with ``from_xml``.

Every element is declared as an array because a service may repeat any of them, and every leaf as a string so that ids
keep their leading zeros. Namespace prefixes are ignored and whitespace is not trimmed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    from_xml,
    get,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from stillwell.functions.text import null_if_empty
from stillwell.operators.joins import estimated_bytes
from stillwell.schemas import TEXT, build_schema

# Schema for an element when only its text content is needed.
PLAIN_ELEMENT = ArrayType(TEXT)

_BYTES_PER_SCAN_TASK = 128 * 2**20
_PARSER_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
}

# Whitespace, comments and processing instructions, which may appear before or after the root element.
_XML_MISC = r"(?:[ \t\r\n]++|<!--.*?-->|<\?.*?\?>)*+"
_PROLOG = rf"(?s)\A\uFEFF?{_XML_MISC}(?:<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*+)?>{_XML_MISC})?"
_NAMESPACE_PREFIX = r"(?:[^\s<>/:]++:)?"


def element(*attributes: str, **children: DataType) -> ArrayType:
    """Build the schema for an element with the given attributes and children."""
    return ArrayType(
        build_schema(**{f"_{name}": TEXT for name in attributes}, **children)
    )


def text_element(*attributes: str) -> ArrayType:
    """Build the schema for an element with the given attributes and text content, readable with :func:`text`."""
    return element(*attributes, _VALUE=PLAIN_ELEMENT, blank=PLAIN_ELEMENT)


def first(parent: Column, *path: str) -> Column:
    """Traverse ``path``, taking the first matching child at each level. Return null if any is missing."""
    for name in path:
        parent = get(parent[name], 0)
    return parent


def text(node: Column) -> Column:
    """Return the text content of a :func:`text_element`, or null if it has none."""
    return null_if_empty(concat_ws("", node["_VALUE"], node["blank"]))


def attribute(node: Column, name: str) -> Column:
    """Return an attribute's value, or null if it is missing or empty."""
    return null_if_empty(node[f"_{name}"])


def root_name(body: Column) -> Column:
    """Return the name of the root element without its namespace prefix."""
    return regexp_extract(body, rf"{_PROLOG}<{_NAMESPACE_PREFIX}([^\s<>/]++)", 1)


def with_parsed_root(responses: DataFrame, **children: DataType) -> DataFrame:
    """Add a ``root`` column with the given children of the body's root element, or null if the body is malformed.

    Only responses with status 200 are parsed.
    """
    schema = build_schema(**children, rootEnd=TEXT, _corrupt_record=TEXT)
    body = when(col("status") == 200, col("body"))
    parsed = from_xml(_mark_root_end(_wrap_blank_text(body)), schema, _PARSER_OPTIONS)

    # The optimizer does not push expressions through a generator, so each body is parsed exactly once.
    documents = _spread(responses).withColumn("root", explode(array(parsed)))
    is_self_closing_root = col("body").rlike(
        rf"{_PROLOG}<(?:[^<>/\"']|\"[^\"]*+\"|'[^']*+')++/>{_XML_MISC}\z"
    )
    is_well_formed = col("root._corrupt_record").isNull() & (
        col("root.rootEnd").isNotNull() | is_self_closing_root
    )
    return documents.withColumn("root", when(is_well_formed, col("root")))


def _mark_root_end(body: Column) -> Column:
    """Insert a marker before the last end tag to detect whether that tag closes the root.

    This is needed because ``from_xml`` ignores any content after the root element.
    """
    return regexp_replace(body, rf"(?s)</[^<>]++>{_XML_MISC}\z", "<rootEnd/>$0")


def _wrap_blank_text(body: Column) -> Column:
    """Wrap whitespace-only text in a ``blank`` child element to preserve it.

    ``from_xml`` drops whitespace-only text from an element with attributes, but keeps it in a child element.
    """
    return regexp_replace(
        body,
        rf">((?:\s|&#(?:9|10|13|32|x9|x[aAdD]|x20);|<!\[CDATA\[\s*+\]\]>)++)"
        rf"(</{_NAMESPACE_PREFIX}(?:value|siteCode|variableCode)\s*+>)",
        "><blank>$1</blank>$2",
    )


def _spread(responses: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores.

    XML compresses so well that a few small files can hold enough work for every core. Larger inputs need no shuffle.
    """
    num_cores = responses.sparkSession.sparkContext.defaultParallelism
    if (
        estimated_bytes(responses) >= num_cores * _BYTES_PER_SCAN_TASK
        or len(responses.inputFiles()) >= num_cores
    ):
        return responses
    return responses.repartition(num_cores, "response_id")
