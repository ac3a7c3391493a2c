"""Incrementally update facts, reports and dimensions from streams.

Stored results are independent of arrival order, batch boundaries and restarts, and late events
are never dropped. See :func:`~wardline.streaming.runner.run_stream` for ``every``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import FEEDS, Feed
from wardline.incremental import dimensions
from wardline.incremental.batches import Batch, Report
from wardline.incremental.facts import FACTS_JOB, FactStore
from wardline.operators.joins import union_by_name
from wardline.plans import audits, estimates
from wardline.schemas import TableSpec, table_spec
from wardline.session import run_concurrently
from wardline.sources.loads import Load
from wardline.sources.tables import Warehouse
from wardline.streaming.runner import run_stream

HOT_KEYS = table_spec(
    "live_hot_keys",
    topic="string",
    msg_key="string",
    approx_messages="bigint",
    topic_messages="bigint",
)
FEED_HEALTH = table_spec(
    "live_feed_health",
    hour_start="timestamp",
    destination="string",
    messages="bigint",
    payload_bytes="bigint",
    without_id="bigint",
    without_time="bigint",
    late="bigint",
)


def stream_fact_tables(
    streams: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    views: Sequence[Report] = (),
    every: str | None = None,
) -> None:
    """Incrementally update the admission and bed fact tables and the ``views`` derived from them.

    All streams share one checkpoint, so a view over two feeds always sees both as of the same
    batch, and each feed is deduplicated once regardless of how many views read it.

    Args:
        streams: A stream of bronze rows per feed, read from a bronze table or parsed from messages.
    """
    missing_feeds = {
        feed.name for view in views for feed in view.feeds if feed not in streams
    }
    if missing_feeds:
        raise ValueError(
            f"the views also need a stream of {', '.join(sorted(missing_feeds))}"
        )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        dfs_by_feed = {
            feed: batch_df.where(F.col("feed") == feed.name).select(
                *feed.bronze.columns
            )
            for feed in streams
        }
        merge_tasks = {
            feed: partial(FactStore(warehouse, feed).keep_first_copies, feed_df, load)
            for feed, feed_df in dfs_by_feed.items()
        }
        batch = Batch(
            warehouse, load, dfs_by_feed, run_concurrently(warehouse.spark, merge_tasks)
        )
        update_tasks = {view.table.name: partial(view.update, batch) for view in views}
        run_concurrently(warehouse.spark, update_tasks)

    tagged_df = union_by_name(
        df.withColumn("feed", F.lit(feed.name)) for feed, df in streams.items()
    )
    run_stream(tagged_df, warehouse, FACTS_JOB, process_batch, every)


def follow_bed_board(
    bed_deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Upsert each bed's current ward, status and patient into the bed board from a stream."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        dimensions.upsert_bed_board(batch_df, warehouse, load)

    run_stream(bed_deliveries, warehouse, "bed_board", process_batch, every)


def follow_patients(
    admissions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Upsert each micro-batch of admissions into the patient dimension."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        dimensions.upsert_patients(
            batch_df, warehouse, load, datetime.now(timezone.utc)
        )

    run_stream(admissions, warehouse, "patients", process_batch, every)


def follow_diagnoses(
    diagnoses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Upsert each micro-batch of diagnoses into the first-and-latest diagnosis dimension."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        dimensions.upsert_diagnoses(batch_df, warehouse, load)

    run_stream(diagnoses, warehouse, "diagnoses", process_batch, every)


def follow_hot_keys(
    messages: DataFrame,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
    every: str | None = None,
) -> None:
    """Track each topic's hot keys (heavy hitters). State is one fixed-size sketch per topic."""
    _write_streaming_aggregate(
        estimates.hot_keys(messages, feeds), warehouse, HOT_KEYS, "hot_keys", every
    )


def follow_feed_health(
    messages: DataFrame,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
    every: str | None = None,
) -> None:
    """Maintain hourly counts of ingested, rejected, incomplete and late messages."""
    health_df = audits.feed_health(messages, feeds)
    _write_streaming_aggregate(health_df, warehouse, FEED_HEALTH, "feed_health", every)


def _write_streaming_aggregate(
    aggregate_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    job: str,
    every: str | None,
) -> None:
    """Overwrite a table with the complete output of a small aggregation after each micro-batch."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        warehouse.table(spec).replace(batch_df)

    run_stream(
        aggregate_df, warehouse, job, process_batch, every, output_mode="complete"
    )
