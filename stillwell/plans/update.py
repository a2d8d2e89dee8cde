"""Pipeline that refreshes a catalog and syncs its store."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from stillwell.catalog.links import EXAMPLE_LINK_TEMPLATES, LinkTemplates
from stillwell.catalog.odm1 import unregistered_databases
from stillwell.catalog.published import (
    ALL_SOURCE_KINDS,
    PublishedCatalog,
    rows_per_network,
)
from stillwell.concurrency import side_by_side
from stillwell.operators.joins import union_all
from stillwell.points.store import PointStore
from stillwell.reports import Reports
from stillwell.schemas import LONG, TEXT, empty_dataframe, build_schema
from stillwell.sources.tables import Sources
from stillwell.sync.catalogued import sync_catalog


@dataclass(frozen=True)
class Update:
    """A single pipeline run over the given source kinds.

    Attributes:
        rebuild_catalog: If false, use the last published catalog.
        sync: If false, leave the store unchanged.
        allow_empty: Publish the catalog even if a source kind returns no rows.
        allow_emptied_networks: Publish the catalog even if a network would lose all its rows.
        lookback: How far before its watermark each series is reprocessed.
        networks: If set, sync only the series in these networks.
        afresh: Run a full refresh, overwriting the entire store with the full history of the synced series.
        count_history: If false, reports count only readings from the watermarks onward and old exports are skipped.
        future_after: Drop readings after this wall-clock time, so a bad clock cannot block a series.
    """

    sources: Sources
    catalog: PublishedCatalog
    store: PointStore
    reports: Reports
    kinds: Sequence[str] = ALL_SOURCE_KINDS
    links: LinkTemplates = EXAMPLE_LINK_TEMPLATES
    rebuild_catalog: bool = True
    sync: bool = True
    allow_empty: bool = False
    allow_emptied_networks: bool = False
    lookback: timedelta = timedelta(0)
    networks: Sequence[str] = ()
    afresh: bool = False
    count_history: bool = True
    future_after: datetime | None = None

    def __post_init__(self) -> None:
        if self.afresh and self.networks:
            raise ValueError(
                "Loading afresh replaces the whole store, so it cannot be limited to some networks."
            )

    def run(self) -> DataFrame:
        """Run the pipeline and return each catalogued series' point counts: before, written and after."""
        steps = [self.store.extents]
        if self.rebuild_catalog:
            steps += [self._publish_catalog, self._report_unregistered]
        extents_before, *_ = side_by_side(self.sources.spark, *steps)
        published = self.catalog.read()
        if self.sync:
            selected = (
                published.filter(col("network").isin(*self.networks))
                if self.networks
                else published
            )
            sync_options = (
                self.lookback,
                self.afresh,
                self.count_history,
                self.future_after,
            )
            load_stats = sync_catalog(
                selected,
                self.sources,
                self.store,
                self.reports,
                self.kinds,
                *sync_options
            ).series
        else:
            load_stats = empty_dataframe(
                self.sources.spark, build_schema(series_id=TEXT, points_written=LONG)
            )
        return _summarize_by_series(
            published, extents_before, load_stats, self.store.extents()
        )

    def _report_unregistered(self) -> None:
        if "odm1" in self.kinds:
            self.reports.write(
                "unregistered_databases", unregistered_databases(self.sources)
            )

    def _publish_catalog(self) -> None:
        self.catalog.refresh(
            self.sources,
            self.kinds,
            self.links,
            self.allow_empty,
            self.allow_emptied_networks,
        )
        self.reports.write("rows_per_network", rows_per_network(self.catalog.read()))


def network_source_kinds(with_feed: bool) -> tuple[str, ...]:
    """Return the source kinds for the observatory networks: the ODM1 databases and, if configured, the gauge feed."""
    return ("feed", "odm1") if with_feed else ("odm1",)


def summarize_by_network(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate the result of :meth:`Update.run` by network. A series shared by two networks is counted in both."""
    network_series = catalog.groupBy("network", "series_id").agg(
        count("*").alias("rows_in_network")
    )
    return (
        network_series.join(summary, "series_id", "left")
        .groupBy("network")
        .agg(
            F.sum("rows_in_network").alias("catalog_rows"),
            count("series_id").alias("series"),
            count_if(col("points_written") > 0).alias("series_loaded"),
            F.sum("points_written").alias("points_written"),
            F.sum("points_after").alias("points_after"),
            F.max("end_ts").alias("end_ts"),
        )
        .fillna(0)
    )


def _summarize_by_series(
    catalog: DataFrame,
    extents_before: DataFrame,
    load_stats: DataFrame,
    extents_after: DataFrame,
) -> DataFrame:
    """Return metrics for each catalogued series, using a union and one aggregation instead of a join per input."""
    inputs = [
        catalog.filter(col("series_id").isNotNull()).select(
            "series_id", lit(True).alias("listed")
        ),
        load_stats.select("series_id", "points_written"),
        extents_after.select(
            "series_id", col("points").alias("points_after"), "end_ts", "end_value"
        ),
    ]
    metrics = [
        F.max(name).alias(name)
        for name in ("points_written", "points_after", "end_ts", "end_value")
    ]
    series = (
        union_all(inputs)
        .groupBy("series_id")
        .agg(count("listed").alias("catalog_rows"), *metrics)
    )
    # Grouping tells Spark the join key is unique, so it can eliminate the join if the caller does not use this column.
    counts_before = extents_before.groupBy("series_id").agg(
        F.sum("points").alias("points_before")
    )
    count_cols = ["points_before", "points_written", "points_after"]
    summary = (
        series.filter(col("catalog_rows") > 0)
        .join(counts_before, "series_id", "left")
        .fillna(0, count_cols)
    )
    return summary.select(
        "series_id", "catalog_rows", *count_cols, "end_ts", "end_value"
    )
