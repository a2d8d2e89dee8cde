"""Result of joining source series to their metadata. The catalog and its exclusion report share the same join."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stillwell.functions.text import first_matching_label


@dataclass(frozen=True)
class JoinResult:
    """Left-joined ``rows`` and the named predicates (``requirements``) that validate them, in evaluation order."""

    rows: DataFrame
    requirements: Mapping[str, Column]

    def complete(self) -> DataFrame:
        """Return the rows that meet every requirement. The optimizer rewrites the outer joins as inner joins."""
        return self.rows.filter(reduce(and_, self.requirements.values()))

    def incomplete(self, *columns: Column | str) -> DataFrame:
        """Return the distinct ``columns`` of invalid rows, with the first failed requirement as ``reason``."""
        reason = first_matching_label(
            {
                name: ~predicate.eqNullSafe(True)
                for name, predicate in self.requirements.items()
            }
        )
        return (
            self.rows.select(*columns, reason.alias("reason"))
            .filter(col("reason").isNotNull())
            .distinct()
        )


def is_matched(join_key: str) -> Column:
    """Return whether a left join matched, given a join key from its right side."""
    return col(join_key).isNotNull()


def unit_columns(alias: str, prefix: str) -> list[Column]:
    """Return the name, type and abbreviation catalog columns for a unit."""
    return [
        col(f"{alias}.name").alias(f"{prefix}_name"),
        col(f"{alias}.detail").alias(f"{prefix}_type"),
        col(f"{alias}.code").alias(f"{prefix}_abbreviation"),
    ]


def level_columns(alias: str) -> list[Column]:
    """Return the code, definition and explanation catalog columns for a quality control or processing level."""
    return [
        col(f"{alias}.code").alias("quality_control_level_code"),
        col(f"{alias}.name").alias("quality_control_level_definition"),
        col(f"{alias}.detail").alias("quality_control_level_explanation"),
    ]
