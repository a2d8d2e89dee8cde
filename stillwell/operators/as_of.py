"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, struct, when

from stillwell.operators.joins import union_all
from stillwell.operators.slices import slice_window, with_slices


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add a ``match`` struct: the latest ``right`` row with the same join keys that is at most ``tolerance`` earlier.

    ``match`` holds ``time_col`` and the other non-key columns of ``right``, whose greatest values break timestamp
    ties. It is null if no row matches. Join keys and timestamps must not be null.

    The tables are unioned and sorted, which avoids a range join. A hot key is split into time slices, and the only
    row that a slice needs from earlier slices, their latest match, is carried forward.
    """
    match = struct(time_col, *right.drop(*on, time_col).columns).alias("match")
    unioned = union_all(
        [
            left.select(*on, time_col, struct("*").alias("row")),
            right.select(*on, time_col, match),
        ]
    )
    sliced = with_slices(unioned, on, time_col)

    earlier_slices = (
        Window.partitionBy(*on)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_slice = sliced.groupBy(*on, "slice").agg(F.max("match").alias("match"))
    carryover = latest_per_slice.withColumn(
        "match", F.max("match").over(earlier_slices)
    ).dropna(subset="match")

    fill_window = slice_window(on, time_col, col("match").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = union_all([sliced, carryover]).withColumn(
        "match", last("match", ignorenulls=True).over(fill_window)
    )
    is_recent = col("match")[time_col] >= col(time_col) - lit(tolerance)
    return filled.filter(col("row").isNotNull()).select(
        "row.*", when(is_recent, col("match")).alias("match")
    )
