"""Read corpus tables and build row keys for joining results back to their source documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import configure_session, size_shuffles
from wardline.sources.folders import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` in ``folder`` and tune the session's shuffles to its size."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    size_shuffles(configure_session(spark), Folder(spark, path).size())
    return spark.read.parquet(path)


def row_key(docs: DataFrame) -> Column:
    """Build ``row``, a null-safe join key that distinguishes different texts with the same id."""
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]))
    # Match the stored type: a cast at join time would stop Spark from reusing the partitioning.
    return key.cast("struct<doc_id: long, text_hash: long>").alias("row")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``row`` key and ``text``."""
    return docs.select(row_key(docs), docs["text"].cast("string").alias("text"))


def exclude_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``row`` column of ``rejected``."""
    return docs.join(rejected, row_key(docs) == rejected["row"], "left_anti")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    For jobs that stage every step, this limits peak disk usage to that of the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
