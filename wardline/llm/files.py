"""Read and write binary files on shared storage from Spark tasks.

Spark's writers only support tables, so these files use Arrow file systems: a local mount, HDFS,
S3 or GCS. Each task attempt writes to unique filenames and returns them as rows, and only the
filenames that Spark commits are ever read. A failed or retried task therefore leaves only
orphaned files that no table references.
"""

from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from wardline.sources.folders import Folder


def resolve_task_location(spark: SparkSession, folder: str) -> str:
    """Return the Arrow-compatible path or URI that tasks use to access ``folder``."""
    return (
        Folder(spark, folder).uri().replace("s3a://", "s3://", 1).removeprefix("file:")
    )


def ensure_empty_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder``, raising ``FileExistsError`` if it exists and is not empty."""
    target = Folder(spark, folder)
    if target.visible_names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()


def write_batch(
    location: str, batch: pa.RecordBatch, suffix: str, codec: str | None = None
) -> str:
    """Write ``batch`` to a new Arrow IPC file under ``location`` and return the filename."""
    filename = f"{uuid4().hex}.{suffix}"
    fs, path = FileSystem.from_uri(f"{location}/{filename}")
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    with fs.open_output_stream(path) as stream:
        with pa.ipc.new_file(stream, batch.schema, options=options) as writer:
            writer.write_batch(batch)
    return filename


def read_batch(location: str, filename: str) -> pa.RecordBatch:
    """Read a batch written by :func:`write_batch`. Uncompressed local files are memory-mapped."""
    fs, path = FileSystem.from_uri(f"{location}/{filename}")
    is_local = isinstance(fs, LocalFileSystem)
    source = pa.memory_map(path) if is_local else fs.open_input_file(path)
    return pa.ipc.open_file(
        source, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).get_batch(0)
