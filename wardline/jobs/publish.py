"""Replay export files as messages into a folder that ingestion can read."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import FEEDS, Feed
from wardline.plans import event_files
from wardline.schemas import FEED_MESSAGES, table_spec
from wardline.session import run_concurrently
from wardline.sources.loads import Load
from wardline.sources.messages import read_folder_stream, send_to_kafka
from wardline.sources.tables import MAX_BYTES_PER_BATCH, Table, Warehouse
from wardline.streaming.runner import run_stream

log = logging.getLogger(__name__)

# Ingestion source name for the published messages.
PUBLISHED = "published"

PUBLISHED_MESSAGES = table_spec(
    "published_messages",
    **FEED_MESSAGES.columns,
    file_id="bigint",
    record_no="int",
    event_id="string",
)
SKIPPED_FILES = table_spec(
    "skipped_files",
    file_id="bigint",
    feed="string",
    written_at="timestamp",
    verdict="string",
)


def publish(
    files: DataFrame, warehouse: Warehouse, load_id: str, feeds: Sequence[Feed] = FEEDS
) -> dict[str, int]:
    """Publish each record in the valid files of ``feeds`` to ``published_messages``.

    Missing and invalid files are skipped and recorded in ``skipped_files``. Writes are idempotent
    per ``load_id``.

    Returns:
        The number of messages per topic in this load.
    """
    outbox = warehouse.table(PUBLISHED_MESSAGES)
    inspected_files = event_files.inspect_files(files, feeds).persist()
    try:
        outbox.append_once(event_files.messages(inspected_files, feeds), load_id)
        invalid_files = inspected_files.where(
            F.col("verdict") != event_files.VERDICT_OK
        )
        if skipped_count := warehouse.table(SKIPPED_FILES).append_once(
            invalid_files, load_id
        ):
            log.warning(
                "skipped %d missing or unsound files; see %s",
                skipped_count,
                SKIPPED_FILES.name,
            )
    finally:
        inspected_files.unpersist()

    topic_counts = outbox.of_load(load_id).read().groupBy("topic").count().collect()
    sent_counts = {feed.topic: 0 for feed in feeds} | dict(topic_counts)
    log.info("messages sent: %s", sent_counts)
    return sent_counts


def publish_pending(
    files: Mapping[Feed, DataFrame], warehouse: Warehouse
) -> dict[str, int]:
    """Incrementally :func:`publish` the new files in each feed's *stream*.

    Each feed has its own checkpoint, so feeds can be published together or one at a time.
    """

    def publish_feed(feed: Feed) -> int:
        sent_counts = Counter()

        def process_batch(batch: DataFrame, load: Load) -> None:
            sent_counts.update(publish(batch, warehouse, load.load_id, [feed]))

        run_stream(files[feed], warehouse, f"publish_{feed.name}", process_batch)
        return sent_counts[feed.topic]

    warehouse.table(PUBLISHED_MESSAGES).create()
    warehouse.table(SKIPPED_FILES).create()
    return run_concurrently(
        warehouse.spark, {feed.topic: partial(publish_feed, feed) for feed in files}
    )


def published_messages(
    warehouse: Warehouse, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Return a streaming DataFrame of all messages published in ``warehouse``."""
    outbox = warehouse.table(PUBLISHED_MESSAGES).create()
    return read_folder_stream(warehouse.spark, outbox.path, max_bytes_per_batch)


def forward_to_kafka(warehouse: Warehouse, servers: str) -> int:
    """Send newly published messages to Kafka with at-least-once delivery and return the count."""

    def send(messages: DataFrame, load_id: str) -> int:
        send_to_kafka(messages, servers)
        return messages.count()

    return _forward(warehouse, "forward_to_kafka", send)


def forward_to_log(warehouse: Warehouse, message_log: Table) -> int:
    """Append each published message to ``message_log`` exactly once and return the number added."""
    return _forward(warehouse, "forward_to_log", message_log.append_once)


def _forward(
    warehouse: Warehouse, job_name: str, send: Callable[[DataFrame, str], int]
) -> int:
    sent_counts = []

    def process_batch(messages: DataFrame, load: Load) -> None:
        sent_counts.append(send(messages, load.load_id))

    run_stream(published_messages(warehouse), warehouse, job_name, process_batch)
    return sum(sent_counts)
