"""Global row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, spark_partition_id

from stillwell.storage.scratch import materialize


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers starting at 1, ordered by ``order_by`` with nulls first.

    An unpartitioned window would sort all rows in a single task. Instead, each range partition is numbered
    independently, and only the row counts, one per shuffle partition, are collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    partition_sizes = dict(partitioned.groupBy("range_no").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))

    offset = get(lit(offsets).cast("array<bigint>"), col("range_no"))
    row_number = offset + F.row_number().over(
        Window.partitionBy("range_no").orderBy(*order_by)
    )
    return partitioned.select(row_number.alias(output_col), *df.columns)
