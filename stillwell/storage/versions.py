"""A version log that provides atomic commits for Parquet tables.

Overwriting Parquet in place loses data if the job fails midway. Instead, each write goes to a new directory and is
then committed by a small manifest file that lists the paths visible to readers::

    data/write=000002-9f31c0aa/month=202403/part-*.parquet
    versions/0000000002.json

An interrupted write leaves only an unreferenced directory. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from stillwell.storage.files import SharedPath, uri_to_location


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. No part of this write is visible, so it is safe to retry."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    Attributes:
        number: Commit sequence number; 0 before the first commit.
        paths: The live directories and files, relative to ``data``, or absolute if registered from an external location.
        position: Last committed position of the stream that writes to the table, used to detect replayed batches.
    """

    number: int = 0
    paths: list[str] = field(default_factory=list)
    position: int | None = None

    @property
    def next_write(self) -> str:
        """The directory name prefix for the next write."""
        return f"write={self.number + 1:06d}-"

    def new_folder(self) -> str:
        """Return a directory name for the next write, unique to each attempt."""
        return self.next_write + uuid.uuid4().hex[:8]


class VersionLog:
    """The committed versions at one location. Designed for a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = SharedPath(spark, location).absolute()
        self.data = f"{self._location}/data"

    def current(self) -> Version:
        manifest_name = SharedPath(
            self._spark, f"{self._location}/versions"
        ).last_name()
        if manifest_name is None:
            return Version()
        return Version(
            **json.loads(
                SharedPath(
                    self._spark, f"{self._location}/versions/{manifest_name}"
                ).read_text()
            )
        )

    def publish(
        self, previous: Version, paths: list[str], position: int | None = None
    ) -> None:
        """Commit ``paths`` as the version after ``previous``. If ``position`` is None, the previous one is kept."""
        version = Version(
            previous.number + 1,
            paths,
            previous.position if position is None else position,
        )
        manifest_path = SharedPath(
            self._spark, f"{self._location}/versions/{version.number:010d}.json"
        )
        try:
            manifest_path.create_text(
                json.dumps(asdict(version)), drafts=f"{self._location}/drafts"
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self._location} already has a version {version.number}."
            ) from exc

    def locate(self, path: str) -> str:
        """Resolve a manifest path to an absolute location."""
        return f"{self.data}/{path}" if path.startswith("write=") else path

    def path_of(self, uri: str) -> str:
        """Convert a file URI reported by Spark to a manifest path."""
        return uri_to_location(uri).removeprefix(f"{self.data}/")

    def unused(self) -> list[str]:
        """List directories and files that were replaced or never committed. Safe to delete while no job is running."""
        live_paths = set(self.current().paths)
        live_ancestors = ancestor_folders(live_paths)

        def find_unreferenced(prefix: str) -> Iterator[str]:
            for name in SharedPath(self._spark, f"{self.data}/{prefix}").names():
                if prefix + name in live_ancestors:
                    yield from find_unreferenced(f"{prefix}{name}/")
                elif prefix + name not in live_paths and not name.startswith("_"):
                    yield f"{self.data}/{prefix}{name}"

        return list(find_unreferenced(""))


def ancestor_folders(paths: Iterable[str]) -> set[str]:
    """Return all ancestor directories of ``paths``."""
    return {
        path[:end] for path in paths for end, char in enumerate(path) if char == "/"
    }
