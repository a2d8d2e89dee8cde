"""Build and publish the combined catalog."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from stillwell.catalog.feed import feed_catalog
from stillwell.catalog.links import EXAMPLE_LINK_TEMPLATES, LinkTemplates
from stillwell.catalog.odm1 import odm1_catalog
from stillwell.catalog.odm2 import odm2_catalog
from stillwell.operators.joins import null_safe_join_condition, join_lookup, union_all
from stillwell.operators.numbering import number_rows
from stillwell.schemas import CATALOG_SCHEMA, NUMBERED_CATALOG_SCHEMA
from stillwell.sources.jdbc import Database
from stillwell.sources.tables import Sources
from stillwell.storage.scratch import materialize
from stillwell.storage.table import Table

log = logging.getLogger(__name__)

CATALOG_BUILDERS = {"feed": feed_catalog, "odm1": odm1_catalog, "odm2": odm2_catalog}
ALL_SOURCE_KINDS = tuple(CATALOG_BUILDERS)
RELATIONAL_SOURCE_KINDS = ("odm1", "odm2")


class EmptyCatalogError(RuntimeError):
    """Raised when a source returns no rows, usually after a failed export. The published catalog is unchanged."""


class EmptiedNetworkError(EmptyCatalogError):
    """Raised when ``networks`` have published rows but none in the new catalog.

    Dropping uncatalogued series would then delete those networks' points.
    """

    def __init__(self, networks: Sequence[str | None]):
        super().__init__(
            f"The new catalog would empty these networks: {', '.join(map(repr, networks))}"
        )
        self.networks = networks


def build_combined_catalog(
    sources: Sources,
    kinds: Sequence[str] = ALL_SOURCE_KINDS,
    links: LinkTemplates = EXAMPLE_LINK_TEMPLATES,
) -> DataFrame:
    """Union the catalog rows of the given source kinds, without materializing them or assigning ``catalog_id``."""
    return union_all(CATALOG_BUILDERS[kind](sources, links) for kind in kinds)


def build_numbered_catalog(
    sources: Sources,
    kinds: Sequence[str] = ALL_SOURCE_KINDS,
    links: LinkTemplates = EXAMPLE_LINK_TEMPLATES,
    allow_empty: bool = False,
) -> DataFrame:
    """Build the combined catalog with ``catalog_id``. Rows are sorted by every column, so the IDs are deterministic.

    Raises:
        EmptyCatalogError: A source kind returned no rows and ``allow_empty`` is not set.
    """
    catalog_df = materialize(
        union_all(
            CATALOG_BUILDERS[kind](sources, links).withColumn("kind", lit(kind))
            for kind in kinds
        )
    )
    if not allow_empty:
        empty_kinds = set(kinds) - {
            row.kind for row in catalog_df.select("kind").distinct().collect()
        }
        if empty_kinds:
            raise EmptyCatalogError(
                f"No catalog rows from: {', '.join(sorted(empty_kinds))}"
            )

    sort_keys = [
        "source_data_service_id",
        "site_code",
        "variable_code",
        "series_id",
        "source_organization",
    ]
    tiebreakers = [
        name
        for name in CATALOG_SCHEMA.names
        if name in catalog_df.columns and name not in sort_keys
    ]
    return number_rows(catalog_df.drop("kind"), sort_keys + tiebreakers, "catalog_id")


def rows_per_network(catalog_df: DataFrame) -> DataFrame:
    """Count the total catalog rows and the rows with a null series key for each network."""
    return catalog_df.groupBy("network").agg(
        count("*").alias("catalog_rows"),
        count_if(col("series_id").isNull()).alias("rows_without_key"),
    )


def assess_refresh_impact(
    published_df: DataFrame, new_df: DataFrame, extents_df: DataFrame
) -> DataFrame:
    """Summarize the potential data loss per network if ``new_df`` replaced ``published_df``.

    Args:
        extents_df: The number of stored ``points`` per ``series_id``.

    Returns:
        ``network``, ``rows_before``, ``rows_built``, ``series_at_risk`` (published series missing from every network
        in the new catalog) and ``points_at_risk`` (the stored points of those series).
    """
    published_series_df = (
        published_df.filter(col("series_id").isNotNull())
        .select("network", "series_id")
        .distinct()
    )
    removed_series_df = published_series_df.join(
        new_df.select("series_id").distinct(), "series_id", "left_anti"
    )
    metric_dfs = [
        published_df.select("network", lit(1).alias("rows_before")),
        new_df.select("network", lit(1).alias("rows_built")),
        removed_series_df.join(extents_df, "series_id", "left").select(
            "network",
            lit(1).alias("series_at_risk"),
            col("points").alias("points_at_risk"),
        ),
    ]
    metrics = ["rows_before", "rows_built", "series_at_risk", "points_at_risk"]
    return (
        union_all(metric_dfs)
        .groupBy("network")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .fillna(0, metrics)
    )


def publish_to_database(
    catalog_df: DataFrame,
    database: Database,
    table: str,
    column_mapping: Mapping[str, str] | None = None,
    identity_column: str | None = None,
    sequence: str | None = None,
) -> None:
    """Overwrite the database table that the web front end reads. An empty catalog raises and leaves it unchanged.

    Args:
        column_mapping: Maps each target column to its catalog column. By default, all columns are written by name.
        identity_column: An auto-increment column in the target table. Its numbering restarts at 1.
        sequence: The sequence that populates ``identity_column``, if the column does not own it.
    """
    if column_mapping:
        catalog_df = catalog_df.select(
            [col(source).alias(target) for target, source in column_mapping.items()]
        )
    materialized_df = materialize(catalog_df)
    if materialized_df.isEmpty():
        raise EmptyCatalogError(f"The new catalog is empty; {table} keeps its rows.")
    database.replace(materialized_df, table, identity_column, sequence)


class PublishedCatalog(Table):
    """The catalog table on shared storage. Rows added since the last :meth:`refresh` have no ``catalog_id``."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, NUMBERED_CATALOG_SCHEMA)

    def refresh(
        self,
        sources: Sources,
        kinds: Sequence[str] = ALL_SOURCE_KINDS,
        links: LinkTemplates = EXAMPLE_LINK_TEMPLATES,
        allow_empty: bool = False,
        allow_emptied_networks: bool = False,
    ) -> None:
        """Rebuild the catalog from the sources. The table is overwritten once, after every source has been built."""
        self.publish(
            build_numbered_catalog(sources, kinds, links, allow_empty),
            allow_emptied_networks,
        )

    def publish(self, new_df: DataFrame, allow_emptied_networks: bool = False) -> None:
        """Overwrite the published catalog unless a network would lose all its rows. Null counts as its own network.

        Raises:
            EmptiedNetworkError: A published network is missing from ``new_df`` and ``allow_emptied_networks`` is not
                set. The table is left unchanged.
        """
        if not allow_emptied_networks and self.versions.current().paths:
            missing_networks = (
                self.read()
                .select("network")
                .subtract(new_df.select("network"))
                .orderBy("network")
                .collect()
            )
            if missing_networks:
                raise EmptiedNetworkError([row.network for row in missing_networks])
        self.replace(new_df)

    def publish_with_report(
        self,
        new_df: DataFrame,
        extents_df: DataFrame,
        allow_emptied_networks: bool = False,
    ) -> DataFrame:
        """Try to :meth:`publish` and return :func:`assess_refresh_impact` with ``rows_after`` and ``published``."""
        impact_df = assess_refresh_impact(self.read(), new_df, extents_df)
        is_published = True
        try:
            self.publish(new_df, allow_emptied_networks)
        except EmptiedNetworkError as error:
            log.warning("%s. The published catalog stays.", error)
            is_published = False
        row_counts_df = (
            self.read().groupBy("network").agg(count("*").alias("rows_after"))
        )
        return (
            impact_df.alias("a")
            .join(
                row_counts_df.alias("b"), null_safe_join_condition(["network"]), "left"
            )
            .select(
                "a.network",
                "rows_before",
                "rows_built",
                coalesce("rows_after", lit(0)).alias("rows_after"),
                "series_at_risk",
                "points_at_risk",
                lit(is_published).alias("published"),
            )
        )

    def update_extents(self, points_df: DataFrame) -> None:
        """Update each row's time range and observation count from ``points_df``. Rows with no points are unchanged."""
        extents_df = points_df.groupBy("series_id").agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("points"),
        )
        column_mapping = {
            "begin_date_time": "first_ts",
            "end_date_time": "last_ts",
            "date_last_updated": "last_ts",
            "number_observations": "points",
        }
        joined_df = join_lookup(self.read(), extents_df, ["series_id"], "left")
        self.replace(
            joined_df.withColumns(
                {
                    target: coalesce(source, target)
                    for target, source in column_mapping.items()
                }
            )
        )
