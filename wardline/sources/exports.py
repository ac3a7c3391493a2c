"""Read and restore export files. Each file is a JSON array of events from one feed.

Files are named after their feed, with an optional numeric suffix: ``admissions.json`` or
``admissions-17.json``. In a DataFrame, each file is one row with the ``schemas.EVENT_FILES``
schema, which is also the archive schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.feeds import FEEDS, Feed
from wardline.sources.folders import Folder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_exports(
    spark: SparkSession,
    path: str,
    feeds: Sequence[Feed] = FEEDS,
    streaming: bool = False,
) -> DataFrame:
    """Read the export files for ``feeds`` in ``path``, one row per file with its full text.

    ``file_id`` is the file name's numeric suffix, or a hash of the name if it has none. Files are
    read whole because Spark's JSON reader would return partial results for a malformed file.
    Raises an error if the directory does not exist.
    """
    feed_names = [feed.name for feed in feeds]
    reader = (
        spark.readStream.option("maxFileAge", "36500d") if streaming else spark.read
    )
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", f"{{{','.join(feed_names)}}}*.json")
        .load(path)
    )
    file_name = F.substring_index("path", "/", -1)
    file_number = F.regexp_extract(file_name, r"^[a-z_]+-(-?\d+)\.json$", 1).try_cast(
        "bigint"
    )
    return files_df.select(
        F.coalesce(file_number, F.xxhash64(file_name)).alias("file_id"),
        F.regexp_extract(file_name, f"^({'|'.join(feed_names)})", 1).alias("feed"),
        F.col("modificationTime").alias("written_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def read_export_streams(
    spark: SparkSession, path: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Return one stream per feed, reading only that feed's files. Files are tracked by name."""
    return {feed: read_exports(spark, path, [feed], streaming=True) for feed in feeds}


def split_by_feed(
    files_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Split a batch or streaming archive into one DataFrame per feed."""
    return {feed: files_df.where(F.col("feed") == feed.name) for feed in feeds}


def restore_exports(
    archive_df: DataFrame, path: str, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Restore the archived exports for ``feeds`` to a new or empty directory, byte for byte.

    Rows with null text are skipped. Executors write through Arrow file systems (local, HDFS, S3 or
    GCS) because Spark's writers cannot set a file name or omit the trailing newline. Task retries
    are idempotent: they write the same bytes to the same paths.
    """
    target = Folder(archive_df.sparkSession, path)
    if target.visible_names():
        raise FileExistsError(f"{path} is not empty")
    target.create()
    uri = target.uri().replace("s3a://", "s3://", 1).removeprefix("file:")

    def write_files(files):
        from pyarrow.fs import FileSystem

        filesystem, root = FileSystem.from_uri(uri)
        for name, content in files:
            with filesystem.open_output_stream(f"{root}/{name}") as stream:
                stream.write(content)

    should_restore = F.col("feed").isin([feed.name for feed in feeds]) & F.isnotnull(
        "file_text"
    )
    archive_df.where(should_restore).select(
        F.format_string("%s-%d.json", "feed", "file_id"),
        F.col("file_text").cast("binary"),
    ).foreachPartition(write_files)
