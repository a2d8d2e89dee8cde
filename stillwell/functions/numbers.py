"""Expressions for parsing and validating sensor values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    isnan,
    lit,
    pmod,
    sort_array,
    when,
)

# Sentinel values that loggers and gauge feeds send for a missing reading.
NO_DATA = -9999.0
SENTINELS = (NO_DATA, -999999.0)

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_number(value: Column) -> Column:
    """Return true unless ``value`` is null or NaN."""
    return value.isNotNull() & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Return true unless ``value`` is null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null for anything else.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal strings.
    """
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive ``divisor``, rounding towards negative infinity."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def median_of(values: Sequence[Column]) -> Column:
    """Return the row-wise median of an odd number of columns."""
    return sort_array(array(*values))[len(values) // 2]
