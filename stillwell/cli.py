"""Catalog, synchronize and analyze water-sensor time series."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from stillwell.catalog.feed import feed_catalog
from stillwell.catalog.front_end import FrontEndTable, usual_columns
from stillwell.catalog.published import (
    ALL_SOURCE_KINDS,
    RELATIONAL_SOURCE_KINDS,
    PublishedCatalog,
    publish_to_database,
)
from stillwell.documents.landing import ingest_documents
from stillwell.documents.series import SERIES_REQUEST_TYPES
from stillwell.plans.databases import DatabaseUpdate
from stillwell.plans.gauges import fetch_and_load
from stillwell.plans.harvest import harvest
from stillwell.plans.histories import load_histories
from stillwell.plans.update import Update, summarize_by_network, network_source_kinds
from stillwell.points.downloads import DownloadExport
from stillwell.points.store import PointStore
from stillwell.reports import Reports
from stillwell.schemas import ODM2_VALUES_SCHEMA, RESPONSES_SCHEMA
from stillwell.session import build_session
from stillwell.settings import Settings, read_settings
from stillwell.sources.jdbc import Database
from stillwell.sources.odm import from_databases
from stillwell.sources.tables import Sources, read_feed_list
from stillwell.sources.web import HttpTransport, fetch_into
from stillwell.storage.table import Table
from stillwell.streaming.exports import (
    ExportSync,
    LateReadings,
    backfill,
    backfill_table,
)
from stillwell.streaming.job import read_stream
from stillwell.sync.blocked import recover_blocked_series
from stillwell.sync.catalogued import write_load_reports
from stillwell.sync.gauges import feed_urls
from stillwell.sync.relational import (
    build_odm2_work_list,
    build_relational_ingest_sources,
)

# Every option is declared once. A command names those that it requires and those that it accepts.
_OPTIONS = {
    "sources": {
        "help": "folder of exported source tables; without it the databases in --settings are read"
    },
    "settings": {
        "type": read_settings,
        "help": "JSON file with databases and link templates",
    },
    "feed-list": {
        "help": "the list of outside gauge series: Parquet, .csv, .json or .jsonl"
    },
    "responses": {"help": "table of fetched documents, as 'fetch' and 'land' write it"},
    "catalog": {"help": "location of the published catalog"},
    "store": {"help": "location of the time-series store"},
    "reports": {"help": "folder that gets a new folder of reports for this run"},
    "skip-catalog": {
        "action": "store_true",
        "help": "use the catalog as it was last published",
    },
    "skip-sync": {"action": "store_true", "help": "leave the store alone"},
    "allow-empty": {
        "action": "store_true",
        "help": "publish the catalog even if a kind of source gives no rows",
    },
    "allow-emptied-networks": {
        "action": "store_true",
        "help": "publish the catalog even if a network vanishes",
    },
    "afresh": {
        "action": "store_true",
        "help": "replace the whole store with the full history of this run's series",
    },
    "lookback-days": {
        "type": float,
        "default": 0.0,
        "help": "read each series again from this far before its mark",
    },
    "new-only": {
        "action": "store_true",
        "help": "do not count readings before the marks, so old files stay unread",
    },
    "ledger": {
        "help": "where to keep count of the exports read so far, so that later runs open only new files"
    },
    "future-after": {
        "type": datetime.fromisoformat,
        "help": "wall-clock time after which no point is believed",
    },
    "network": {
        "action": "append",
        "default": [],
        "help": "synchronize only this network; may be repeated",
    },
    "until": {
        "type": date.fromisoformat,
        "help": "the last day to ask for, by default today",
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": "requests that may be under way at once to one host",
    },
    "folder": {"help": "the folder to read"},
    "request-type": {
        "choices": SERIES_REQUEST_TYPES,
        "default": "values",
        "help": "the kind of the documents",
    },
    "table": {"help": "name of the table in the catalog database"},
    "row-number": {
        "help": "column of that table which the database numbers itself; it restarts at 1"
    },
    "sequence": {
        "help": "sequence that gives those numbers, if the column does not own it; it restarts at 1"
    },
    "file-list": {"help": "each file's name and series_id: Parquet or .csv"},
    "late": {"help": "location of the job that collects late readings"},
    "site-list": {
        "action": "append",
        "help": "URL of a service's site list; may be repeated",
    },
    "month": {
        "type": int,
        "action": "append",
        "help": "only this month, as yyyyMM; may be repeated",
    },
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "name": {"help": "package and function, such as analytics.daily_statistics"},
    "out": {"help": "where to write the result"},
}
_SOURCE_OPTIONS = ("sources", "settings")
_FEED_OPTIONS = ("feed-list", "responses")
_RUN_OPTIONS = ("catalog", "store", "reports")
_SKIP_OPTIONS = ("skip-catalog", "skip-sync")
_RESUME_OPTIONS = ("lookback-days", "future-after")
_EXPORT_OPTIONS = ("new-only", "ledger")
_STAGE_OPTIONS = (
    *_SKIP_OPTIONS,
    *_RESUME_OPTIONS,
    *_EXPORT_OPTIONS,
    "allow-empty",
    "allow-emptied-networks",
    "afresh",
    "network",
)
_NUMBERING_OPTIONS = ("row-number", "sequence")


def update(
    spark: SparkSession,
    options: argparse.Namespace,
    kinds: Sequence[str] = ALL_SOURCE_KINDS,
) -> None:
    """Rebuild the catalog from all sources and synchronize every series."""
    catalog = PublishedCatalog(spark, options.catalog)
    reports = Reports(spark, options.reports)
    run = Update(
        _load_sources(spark, options),
        catalog,
        PointStore(spark, options.store),
        reports,
        kinds,
        links=options.settings.links,
        rebuild_catalog=not options.skip_catalog,
        sync=not options.skip_sync,
        allow_empty=options.allow_empty,
        allow_emptied_networks=options.allow_emptied_networks,
        lookback=timedelta(days=options.lookback_days),
        networks=options.network,
        afresh=options.afresh,
        count_history=not options.new_only,
        future_after=options.future_after,
    )
    summary = reports.write("summary", run.run())
    reports.write("networks", summarize_by_network(summary, catalog.read())).show(
        truncate=False
    )


def update_relational(spark: SparkSession, options: argparse.Namespace) -> None:
    """Like 'update', for the ODM1 and ODM2 databases only."""
    update(spark, options, RELATIONAL_SOURCE_KINDS)


def update_networks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Like 'update', for the ODM1 databases and, given --feed-list, the gauge feed."""
    update(
        spark, options, network_source_kinds(with_feed=options.feed_list is not None)
    )


def update_databases(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refill the web front end's table and synchronize its relational series, transferring only due readings."""
    reports = Reports(spark, options.reports)
    run = DatabaseUpdate(
        _load_sources(spark, options),
        _build_front_end_table(options),
        PointStore(spark, options.store),
        reports,
        links=options.settings.links,
        rebuild_catalog=not options.skip_catalog,
        sync=not options.skip_sync,
        lookback=timedelta(days=options.lookback_days),
        future_after=options.future_after,
    )
    reports.write("summary", run.run()).groupBy().sum(
        "rows_due", "rows_dropped", "points_written"
    ).show()


def release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine the points that are dated in the future, and load what their series have missed."""
    intakes = build_relational_ingest_sources(
        PublishedCatalog(spark, options.catalog).read(), _load_sources(spark, options)
    )
    reports = Reports(spark, options.reports)
    load = write_load_reports(
        recover_blocked_series(
            PointStore(spark, options.store), intakes, options.future_after
        ),
        reports,
    )
    reports.write("changes", load.changes).groupBy("change").count().show()


def load_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load saved documents of any length, each the history of one series, into the store."""
    reports = Reports(spark, options.reports)
    load_histories(spark, options.folder, options.file_list, options.store, reports)
    reports.read("rejected_files").groupBy("verdict").count().show()


def sync_odm2(spark: SparkSession, options: argparse.Namespace) -> None:
    """Synchronize the ODM2 series of the published catalog."""
    options.skip_catalog = True
    update(spark, options, ("odm2",))


def sync_gauges(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch and load, month by month, what the store lacks of the published catalog's gauge series."""
    fetch_and_load(
        PublishedCatalog(spark, options.catalog).read(),
        PointStore(spark, options.store),
        Table(spark, options.responses, RESPONSES_SCHEMA),
        Reports(spark, options.reports),
        HttpTransport(),
        last_day=options.until or date.today(),
        connections=options.connections,
    )


def harvest_services(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load every series that the WaterML services behind the given site lists offer."""
    responses = Table(spark, options.responses, RESPONSES_SCHEMA)
    reports = Reports(spark, options.reports)
    urls = spark.createDataFrame([(url,) for url in options.site_list], "url string")
    site_lists = fetch_into(
        responses, urls, HttpTransport(), "sites", options.connections
    )
    store = PointStore(spark, options.store)
    requests = harvest(
        site_lists, responses, store, reports, HttpTransport(), options.connections
    )
    reports.write("requests", requests).groupBy("verdict").count().show()


def follow_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream the logger exports that land in a folder into the store and, given --late, collect the late readings."""
    work_list = build_odm2_work_list(
        PublishedCatalog(spark, options.catalog).read(), _load_sources(spark, options)
    )
    exports = read_stream(
        spark, options.folder, ODM2_VALUES_SCHEMA, recursiveFileLookup=True
    )
    jobs = [ExportSync(spark, options.store, work_list)]
    if options.late:
        jobs.append(LateReadings(spark, options.late, work_list))
    running = [job.start(exports, options.every) for job in jobs]
    while running:
        running = [one for one in running if not one.awaitTermination(1)]


def backfill_late(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the late readings that 'follow-exports' has collected into the store."""
    changes = backfill(
        PointStore(spark, options.store), backfill_table(spark, options.late)
    )
    Reports(spark, options.reports).write("changes", changes).groupBy(
        "change"
    ).count().show()


def fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the document of every gauge series into the responses table."""
    urls = feed_urls(feed_catalog(_load_sources(spark, options)))
    responses = Table(spark, options.responses, RESPONSES_SCHEMA)
    fetch_into(
        responses, urls, HttpTransport(), connections=options.connections
    ).groupBy("status").count().show()


def land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a folder of saved documents to the responses table and validate them."""
    landed = ingest_documents(
        options.folder,
        Table(spark, options.responses, RESPONSES_SCHEMA),
        options.request_type,
    )
    landed.groupBy("verdict").count().show()


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the rows of the web front end's table with the published catalog."""
    catalog = PublishedCatalog(spark, options.catalog).read()
    columns = options.settings.catalog_columns
    numbering = options.row_number, options.sequence
    publish_to_database(
        catalog, _get_catalog_database(options), options.table, columns, *numbering
    )


def refresh_front_end(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the catalog from the sources straight into the web front end's existing table."""
    print(
        _build_front_end_table(options)
        .refresh(_load_sources(spark, options), options.settings.links)
        .count(),
        "rows",
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the catalogued series as CSV files, one folder per network."""
    downloads = DownloadExport(spark, options.out)
    downloads.export(
        PointStore(spark, options.store).read(),
        PublishedCatalog(spark, options.catalog).read(),
    )
    print(downloads.folder())


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a new store from existing Parquet points, which are left untouched."""
    PointStore(spark, options.store).points.adopt(options.folder)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Gather the store's small files, and list the paths that it no longer uses."""
    points = PointStore(spark, options.store).points
    points.compact(options.month)
    print(*points.versions.unused(), sep="\n")


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of exported tables, and show its result or write it as Parquet."""
    package, _, function = options.name.partition(".")
    try:
        run = getattr(importlib.import_module(f"stillwell.{package}.queries"), function)
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(
            f"There is no query {options.name}. The README lists them all."
        ) from None
    result = run(spark, options.sources)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stillwell", description=__doc__)
    parser.set_defaults(
        **{
            name.replace("-", "_"): option.get("default")
            for name, option in _OPTIONS.items()
        }
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, required: Sequence[str], accepted: Sequence[str] = ()
    ) -> None:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        for name in (*required, *accepted):
            command.add_argument(
                f"--{name}", required=name in required, **_OPTIONS[name]
            )
        command.set_defaults(run=run, settings=Settings())

    add(update, _RUN_OPTIONS, _SOURCE_OPTIONS + _FEED_OPTIONS + _STAGE_OPTIONS)
    add(update_relational, _RUN_OPTIONS, _SOURCE_OPTIONS + _STAGE_OPTIONS)
    add(update_networks, _RUN_OPTIONS, _SOURCE_OPTIONS + _FEED_OPTIONS + _STAGE_OPTIONS)
    add(
        update_databases,
        ("settings", "table", "store", "reports"),
        ("feed-list", *_SKIP_OPTIONS, *_RESUME_OPTIONS, *_NUMBERING_OPTIONS),
    )
    add(sync_odm2, _RUN_OPTIONS, _SOURCE_OPTIONS + _RESUME_OPTIONS + _EXPORT_OPTIONS)
    add(release, (*_RUN_OPTIONS, "future-after"), _SOURCE_OPTIONS)
    add(load_history, ("folder", "file-list", "store", "reports"))
    add(sync_gauges, (*_RUN_OPTIONS, "responses"), ("until", "connections"))
    add(
        harvest_services,
        ("site-list", "responses", "store", "reports"),
        ("connections",),
    )
    add(
        follow_exports,
        ("folder", "catalog", "store"),
        (*_SOURCE_OPTIONS, "every", "late"),
    )
    add(backfill_late, ("store", "late", "reports"))
    add(fetch, _FEED_OPTIONS, ("connections",))
    add(land, ("folder", "responses"), ("request-type",))
    add(publish, ("catalog", "settings", "table"), _NUMBERING_OPTIONS)
    add(
        refresh_front_end,
        ("settings", "table"),
        ("sources", "feed-list", *_NUMBERING_OPTIONS),
    )
    add(export, ("catalog", "store", "out"))
    add(adopt, ("folder", "store"))
    add(compact, ("store",), ("month",))
    add(query, ("name", "sources"), ("out",))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stillwell").setLevel(logging.INFO)
    options.run(build_session(), options)


def _get_catalog_database(options: argparse.Namespace) -> Database:
    if options.settings.catalog_database is None:
        raise SystemExit("The settings name no catalog_database.")
    return options.settings.catalog_database


def _build_front_end_table(options: argparse.Namespace) -> FrontEndTable:
    columns = options.settings.catalog_columns or usual_columns()
    return FrontEndTable(
        _get_catalog_database(options),
        options.table,
        columns,
        options.row_number,
        options.sequence,
    )


def _load_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    if not (options.sources or options.settings.sources or options.feed_list):
        raise SystemExit(
            "Give --sources, or --settings with at least one source database."
        )
    if options.sources:
        sources = Sources.from_folder(spark, options.sources, options.ledger)
    else:
        sources = from_databases(spark, options.settings.sources)
    if options.feed_list:
        sources = sources.with_tables(
            feed_series=read_feed_list(spark, options.feed_list)
        )
    if options.responses:
        sources = sources.with_tables(
            waterml_responses=Table(spark, options.responses, RESPONSES_SCHEMA).read()
        )
    return sources
