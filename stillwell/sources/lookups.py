"""Small lookup tables, stored in a single table with ``kind`` as the discriminator column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stillwell.sources.tables import Sources


def applies_to(scope: Column, database: Column) -> Column:
    """Check whether an entry whose ``source_name`` is ``scope`` applies to a database. A null scope applies to all."""
    return scope.isNull() | (scope == database)


class Lookups:
    """Joins lookup entries to rows that come from the source database named by ``database``."""

    def __init__(self, sources: Sources, database: Column):
        self._entries = sources["odm_lookups"]
        self._database = database

    def attach(
        self,
        df: DataFrame,
        kind: str,
        join_key: str,
        alias: str | None = None,
        by: str = "entry_id",
    ) -> DataFrame:
        """Left-join the entries of one kind whose ``by`` column equals ``join_key``.

        The lookup columns are qualified by ``alias``, which defaults to ``kind``, as in ``unit.name``.
        """
        alias = alias or kind
        join_condition = (col(f"{alias}.{by}") == col(join_key)) & applies_to(
            col(f"{alias}.source_name"), self._database
        )
        return df.join(
            self._entries.filter(col("kind") == kind).alias(alias),
            join_condition,
            "left",
        )
