"""Estimate task counts from row counts."""

import math

from pyspark.sql import SparkSession

# Number of narrow rows that one task can aggregate or sort in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and limits each task to about ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, but readings are many times larger in memory.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )
