"""Helper for counting how many times a job scans the same files."""

from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from stillwell.storage.files import uri_to_location


@contextmanager
def recorded_passes():
    """Yield a list that records the input directories of every Parquet write, count or collect."""
    scanned_dirs = []

    def record_scans(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            scanned_dirs.extend(
                {uri_to_location(uri).rpartition("/")[0] for uri in df.inputFiles()}
            )
            return action(instance, *args, **kwargs)

        return wrapper

    with ExitStack() as stack:
        for cls, method_name in (
            (DataFrameWriter, "parquet"),
            (DataFrame, "count"),
            (DataFrame, "collect"),
        ):
            stack.enter_context(
                patch.object(cls, method_name, record_scans(getattr(cls, method_name)))
            )
        yield scanned_dirs
