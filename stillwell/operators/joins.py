"""Joins and unions."""

import math
import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stillwell.storage.scratch import materialize

# Number of most frequent keys that a join considers for salting. Any other key holds less than 1/256 of the rows and
# is left to adaptive query execution.
MAX_HOT_KEYS = 256

# A hot key gets this many salts for each task that it would fill, because some salts hash to the same partition.
SALTS_PER_TASK = 4

_GENERATE_NODE_PATTERN = re.compile(r"^[ :+-]*Generate ", re.MULTILINE)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def null_safe_join_condition(columns: Sequence[str]) -> Column:
    """Build a null-safe equality join condition between DataFrames aliased ``a`` and ``b``."""
    return reduce(
        and_, [col(f"a.{name}").eqNullSafe(col(f"b.{name}")) for name in columns]
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its source files, without computing it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are known to be within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate ignores how many rows a generator such as ``explode`` makes, so a plan with one is never trusted.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = df._jdf.queryExecution().optimizedPlan()
    return estimated_bytes(df) <= threshold and not _GENERATE_NODE_PATTERN.search(
        plan.toString()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    bounded: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed table to a ``lookup`` with few rows per key.

    A lookup that may be too large to broadcast is materialized to get its actual size. If it fits, it is broadcast and
    ``df`` is not shuffled. Otherwise a scan of the join keys finds the hot keys, and each is salted in proportion to
    its share of the rows. Only the lookup rows for those keys are replicated.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        bounded: Whether each key has few rows in ``df`` by construction. If so, hot key detection is skipped.
    """
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    if bounded:
        return df.join(lookup, list(on), how)

    key_hash = xxhash64(*[col(name).cast(df.schema[name].dataType) for name in on])
    num_salts = salt_counts(df, key_hash)
    # Derive the salt from the row's content so it is deterministic when tasks are retried after an executor loss.
    salted = df.withColumn("salt", pmod(F.hash(*df.columns), num_salts))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def salt_counts(df: DataFrame, key_hash: Column) -> Column:
    """Return the number of salts per key: 1 unless the key alone would fill a task. Uses a fixed-size top-k sketch."""
    sketch = expr(f"approx_top_k(key_hash, {MAX_HOT_KEYS}, {8 * MAX_HOT_KEYS})")
    total_rows, top_keys = (
        df.select(key_hash.alias("key_hash")).agg(F.count("*"), sketch).first()
    )
    task_rows = max(total_rows / shuffle_partitions(df.sparkSession), 1)
    entries = [
        f"{key}L, {math.ceil(SALTS_PER_TASK * count / task_rows)}"
        for key, count in top_keys
        if count > task_rows
    ]
    return (
        coalesce(expr(f"map({', '.join(entries)})")[key_hash], lit(1))
        if entries
        else lit(1)
    )
