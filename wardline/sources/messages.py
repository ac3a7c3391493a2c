"""Streaming sources and sinks for message logs, backed by a Parquet directory or Kafka.

Messages use the ``schemas.FEED_MESSAGES`` schema in both cases. Kafka requires Spark's
``spark-sql-kafka`` connector on the classpath.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.feeds import FEEDS, Feed
from wardline.schemas import FEED_MESSAGES
from wardline.sources.tables import MAX_BYTES_PER_BATCH, Table

# Roughly the same data volume as a file source micro-batch.
MAX_MESSAGES_PER_BATCH = 200_000_000


def read_folder_stream(
    spark: SparkSession, path: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the messages for all topics in ``path``, starting from the oldest file."""
    return Table(spark, FEED_MESSAGES, path).stream(max_bytes_per_batch)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    feeds: Sequence[Feed] = FEEDS,
    **options: str,
) -> DataFrame:
    """Stream the feeds' topics through one subscription, starting from the earliest offsets."""
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(feed.topic for feed in feeds),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
    }
    records_df = (
        spark.readStream.format("kafka").options(**default_options | options).load()
    )
    return from_kafka_records(records_df)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema.

    The record timestamp is used as ``received_at``, so replays are deterministic.
    """
    return records_df.select(
        F.xxhash64("topic", "partition", "offset").alias("message_id"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("received_at"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages_df.selectExpr("topic", "msg_key AS key", "msg_value AS value")


def send_to_kafka(messages_df: DataFrame, bootstrap_servers: str) -> None:
    """Publish each message to its topic with at-least-once delivery."""
    writer = to_kafka_records(messages_df).write.format("kafka")
    writer.option("kafka.bootstrap.servers", bootstrap_servers).save()
