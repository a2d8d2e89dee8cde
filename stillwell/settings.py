"""The CLI's optional JSON settings file, which configures database connections and public link templates."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from stillwell.catalog.links import LinkTemplates
from stillwell.sources.jdbc import Database
from stillwell.sources.odm import (
    CombinedDatabase,
    Layout,
    Odm1Database,
    Odm2Database,
    VariableLevels,
)

_LAYOUTS = {
    "odm1": Odm1Database,
    "odm2": Odm2Database,
    "variable_levels": VariableLevels,
    "combined": CombinedDatabase,
}


@dataclass(frozen=True)
class Settings:
    """The parsed contents of a settings file. See the README for the format."""

    sources: list[Layout] = field(default_factory=list)
    links: LinkTemplates = field(default_factory=LinkTemplates)
    catalog_database: Database | None = None
    catalog_columns: Mapping[str, str] | None = None


def read_settings(file: str) -> Settings:
    config = json.loads(Path(file).read_text(encoding="utf-8"))
    return Settings(
        sources=[
            _parse_source(**source_config)
            for source_config in config.get("sources", [])
        ],
        links=LinkTemplates(**config.get("links", {})),
        catalog_database=(
            _database(config["catalog_database"])
            if "catalog_database" in config
            else None
        ),
        catalog_columns=config.get("catalog_columns"),
    )


def _parse_source(layout: str, database: Mapping, **options) -> Layout:
    return _LAYOUTS[layout](database=_database(database), **options)


def _database(config: Mapping) -> Database:
    return Database(**config) if "url" in config else Database.on_server(**config)
