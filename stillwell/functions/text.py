"""Expressions for strings and labels."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, when


def fill_template(template: str, **fields: Column) -> Column:
    """Fill the ``{name}`` placeholders in ``template`` without escaping. A null field makes the result null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(fields[name].cast("string"))
    return concat(*parts)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
