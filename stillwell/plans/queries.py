"""End-to-end runs over a folder of exported tables, using a temporary catalog and store in scratch space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stillwell.catalog.published import RELATIONAL_SOURCE_KINDS, PublishedCatalog
from stillwell.plans.update import Update, summarize_by_network, network_source_kinds
from stillwell.points.store import create_scratch_store
from stillwell.reports import Reports
from stillwell.sources.tables import Sources, table_location
from stillwell.storage.files import SharedPath
from stillwell.storage.scratch import new_scratch_path


def run_relational_update(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the catalog from all relational databases, sync its series and return a per-series summary."""
    return _build_update(spark, folder, RELATIONAL_SOURCE_KINDS).run()


def run_network_update(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the catalog from the ODM1 databases and any gauge feed, sync its series and summarize by network."""
    has_feed = SharedPath(spark, table_location(folder, "feed_series")).exists()
    update = _build_update(spark, folder, network_source_kinds(has_feed))
    return summarize_by_network(update.run(), update.catalog.read())


def _build_update(
    spark: SparkSession, folder: str, source_kinds: Sequence[str]
) -> Update:
    catalog = PublishedCatalog(spark, new_scratch_path(spark, "catalog"))
    sources = Sources.from_folder(spark, folder)
    store = create_scratch_store(spark, folder)
    # The catalog is new, so there are no published rows that an empty source could wipe out.
    return Update(
        sources, catalog, store, Reports(spark), source_kinds, allow_empty=True
    )
