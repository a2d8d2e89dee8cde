"""Convert a DataFrame of keys into a literal predicate that, unlike a join, is pushed down to the Parquet scan."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, substring

from stillwell.schemas import TEXT

# Maximum IN-list size and range count per filter. Above these limits it gets less selective but never drops a key.
LISTED_KEYS = 4_096
MAX_RANGES = 32

Key = str | int


@dataclass(frozen=True)
class KeyFilter:
    """A ``condition`` that matches every key. If ``exact`` is true, it has no false positives."""

    condition: Column
    exact: bool


def build_key_filter(keys_df: DataFrame, column: str) -> KeyFilter:
    """Build a filter for any number of string or integer keys in one column of ``keys_df``, ignoring nulls.

    The keys are covered by ranges that exclude the widest gaps, so the scan can skip row groups and pages using their
    statistics. Small key sets also get an IN list, which enables dictionary and Bloom filter pruning. Large key sets
    are first bucketed by their leading characters or bits to bound the number of rows collected to the driver.
    """
    non_null_keys = keys_df.select(column).dropna()
    key = col(column)
    if keys_df.schema[column].dataType == TEXT:
        prefixes = [substring(key, 1, length) for length in (24, 12, 8, 6, 3, 0)]
    else:
        prefixes = [
            shiftright(key.cast("long"), bits) for bits in (4, 8, 16, 24, 40, 63)
        ]
    for bucket in (key, *prefixes):
        intervals = (
            non_null_keys.groupBy(bucket.alias("span"))
            .agg(F.min(key), F.max(key))
            .take(LISTED_KEYS + 1)
        )
        if len(intervals) <= LISTED_KEYS:
            break
    intervals = sorted((low, high) for _, low, high in intervals)
    if all(low == high for low, high in intervals):
        return KeyFilter(
            is_in(column, [low for low, _ in intervals])
            & _range_condition(column, intervals),
            exact=True,
        )
    return KeyFilter(_range_condition(column, intervals), exact=False)


def is_in(column: str, keys: Iterable[Key]) -> Column:
    """Build an IN predicate like ``isin``, but without one JVM call per key."""
    literals = ", ".join(map(_sql_literal, keys))
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def _range_condition(column: str, intervals: Sequence[tuple[Key, Key]]) -> Column:
    """Build a range predicate, merging sorted intervals across the smallest gaps into at most ``MAX_RANGES`` ranges."""
    if not intervals:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(intervals)),
        key=lambda i: _key_distance(intervals[i - 1][1], intervals[i][0]),
        reverse=True,
    )
    index_bounds = pairwise(
        [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(intervals)]
    )
    ranges = [
        (_sql_literal(intervals[start][0]), _sql_literal(intervals[end - 1][1]))
        for start, end in index_bounds
    ]
    return expr(
        " OR ".join(
            f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in ranges
        )
    )


def _key_distance(lower: Key, upper: Key) -> int:
    """Return the gap between two keys. For strings, a shorter common prefix means a larger gap."""
    return (
        -len(commonprefix([lower, upper])) if isinstance(lower, str) else upper - lower
    )


def _sql_literal(key: Key) -> str:
    return (
        f"CAST(X'{key.encode().hex()}' AS STRING)" if isinstance(key, str) else str(key)
    )
