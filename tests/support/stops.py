"""Fault injection for simulating a job crash at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

from stillwell.storage.versions import VersionLog


class Stopped(Exception):
    """Simulates a killed process: the job does not catch it and no cleanup runs."""


@contextmanager
def stopping_before_publication(table: str, after: int = 0):
    """Raise ``Stopped`` once ``table`` has written its files but before it publishes them, allowing ``after`` writes first."""
    original_publish = VersionLog.publish
    attempts = []

    def publish_or_raise(version_log, previous, *changes):
        if version_log.data.endswith(f"/{table}/data"):
            attempts.append(previous)
            if len(attempts) > after:
                raise Stopped(table)
        original_publish(version_log, previous, *changes)

    with patch.object(VersionLog, "publish", publish_or_raise):
        yield
