"""Helpers for building small DataFrames and inspecting their query plans."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts or from tuples of the leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, without truncation."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows output by its scans. The plan must have no shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
