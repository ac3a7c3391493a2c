"""Fault injection for testing that rerunning a job recovers from a failure at a given write."""

import threading
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.readwriter import DataFrameWriter


class SimulatedFailure(Exception):
    pass


@contextmanager
def failing_after_writes(count: int):
    """Raise :class:`SimulatedFailure` right after ``count`` Parquet writes and on any later attempt."""
    original_write = DataFrameWriter.parquet
    lock = threading.Lock()
    written_paths = []

    def write_then_fail(writer, path, **options):
        with lock:
            if len(written_paths) < count:
                original_write(writer, path, **options)
                written_paths.append(path)
            if len(written_paths) == count:
                raise SimulatedFailure(path)

    with patch.object(DataFrameWriter, "parquet", write_then_fail):
        yield
