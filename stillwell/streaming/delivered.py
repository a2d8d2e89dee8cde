"""Track delivered readings for deduplication, using about one bit per reading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_or_agg,
    conv,
    getbit,
    lit,
    shiftright,
    substring,
)

from stillwell.schemas import BYTES, INT, LONG, build_schema
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table

_BITMAP_KEY = ["export_no", "bucket"]


class DeliveredIds:
    """The ``value_id`` values of each export, stored as one bitmap per non-empty bucket of 32,768 consecutive IDs."""

    def __init__(self, spark: SparkSession, location: str):
        self.bitmaps = Table(
            spark,
            location,
            build_schema(export_no=INT, bucket=LONG, bits=BYTES),
            cluster_by=_BITMAP_KEY,
        )

    def add(self, readings_df: DataFrame) -> None:
        """Record the IDs in ``readings_df`` as delivered. This is idempotent."""
        bitmap_agg = bitmap_construct_agg(bitmap_bit_position("value_id")).alias("bits")
        new_df = materialize(
            readings_df.groupBy("export_no", _bucket()).agg(bitmap_agg)
        )
        existing_df = self.bitmaps.read_near(new_df).join(
            new_df, _BITMAP_KEY, "left_semi"
        )
        merged_df = (
            new_df.unionByName(existing_df)
            .groupBy(_BITMAP_KEY)
            .agg(bitmap_or_agg("bits").alias("bits"))
        )
        self.bitmaps.upsert(materialize(merged_df), _BITMAP_KEY)

    def unseen(self, readings_df: DataFrame) -> DataFrame:
        """Return the readings whose IDs have not been recorded. ``readings_df`` should be materialized."""
        bit_position = bitmap_bit_position("value_id")
        byte_value = conv(
            F.hex(substring("bits", shiftright(bit_position, 3) + 1, lit(1))), 16, 10
        ).cast("int")
        # Force a sort-merge join: bitmaps compress so well in Parquet that file size understates the broadcast size.
        bitmaps_df = self.bitmaps.read_near(readings_df).hint("merge")
        joined_df = readings_df.select("*", _bucket()).join(
            bitmaps_df, _BITMAP_KEY, "left"
        )
        return joined_df.filter(
            ~getbit(byte_value, bit_position % 8).eqNullSafe(1)
        ).select(readings_df.columns)


def _bucket() -> Column:
    return bitmap_bucket_number("value_id").alias("bucket")
