"""Ingest the message stream, routing each message to exactly one bronze table or to rejects."""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from wardline.feeds import FEEDS, Feed
from wardline.plans import bronze
from wardline.schemas import REJECTS, TableSpec
from wardline.session import run_concurrently
from wardline.sources.loads import Load
from wardline.sources.stores import Target
from wardline.streaming.runner import run_stream


def get_destination_tables(feeds: Sequence[Feed] = FEEDS) -> list[TableSpec]:
    """Return the specs of the feeds' bronze tables and the rejects table."""
    return [*(feed.bronze for feed in feeds), REJECTS]


def ingest(
    messages: DataFrame,
    target: Target,
    feeds: Sequence[Feed] = FEEDS,
    every: str | None = None,
    source: str = "log",
) -> dict[str, int]:
    """Append a stream of messages from all topics to the destination tables.

    Invalid messages never fail the stream. A restart resumes from the checkpoint without
    ingesting any message twice. See :func:`~wardline.streaming.runner.run_stream` for ``every``.

    Args:
        source: Name of the message source. Each source has its own checkpoint.

    Returns:
        The number of rows that this run appended to each table.
    """
    row_counts = Counter(
        {
            target.table(spec).create().spec.name: 0
            for spec in get_destination_tables(feeds)
        }
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        row_counts.update(land(batch_df, target, load.load_id, feeds))

    run_stream(messages, target.workspace, f"ingest_{source}", process_batch, every)
    return dict(row_counts)


def land(
    messages: DataFrame, target: Target, load_id: str, feeds: Sequence[Feed] = FEEDS
) -> dict[str, int]:
    """Append one batch of messages to the destination tables, idempotently per ``load_id``.

    Each feed parses only its own topic and fields, so the batch does not need to be cached.
    """
    dfs = {feed.bronze: bronze.parse_feed(messages, feed) for feed in feeds}
    dfs[REJECTS] = bronze.select_rejects(bronze.classify_messages(messages, feeds))
    return _append_all(dfs, target, load_id)


def append_valid_messages(
    classified_df: DataFrame,
    target: Target,
    load_id: str,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[str, int]:
    """Append each feed's valid messages to its bronze table. The input must be materialized."""
    dfs = {feed.bronze: bronze.deliveries(classified_df, feed) for feed in feeds}
    return _append_all(dfs, target, load_id)


def _append_all(
    dfs: dict[TableSpec, DataFrame], target: Target, load_id: str
) -> dict[str, int]:
    append_tasks = {
        spec.name: partial(target.table(spec).append_once, dfs[spec], load_id)
        for spec in dfs
    }
    return run_concurrently(target.spark, append_tasks)
