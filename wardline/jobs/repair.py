"""Repair data from earlier loads. Existing bronze rows and rejects are never modified."""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import FEEDS, Feed
from wardline.jobs.setup import create_bronze
from wardline.operators.joins import union_by_name
from wardline.plans import bronze, repairs
from wardline.schemas import REJECTS, table_spec
from wardline.session import run_concurrently
from wardline.sources.loads import Load
from wardline.sources.stores import Source
from wardline.sources.tables import Table, Warehouse
from wardline.streaming.ingest import append_valid_messages
from wardline.streaming.runner import run_stream

REPLAYED_MESSAGES = table_spec(
    "replayed_messages",
    message_id="bigint",
    rejected_as="string",
    topic="string",
    msg_value="string",
    event_id="string",
)

_REPAIR_LOAD = "repaired"


def repair_bronze(source: Source, target: Warehouse) -> dict[str, int]:
    """Start a new warehouse from raw tables whose columns are read from their payloads again.

    Returns:
        The rows written per table. :func:`repaired_values` lists what changed in them.
    """
    if any(table.load_ids() - {_REPAIR_LOAD} for table in create_bronze(target)):
        raise ValueError(
            f"{target.root} already holds raw rows; repair into a new warehouse"
        )

    def repair_feed(feed: Feed) -> int:
        reparsed = repairs.reparse(source.read(feed.bronze), feed)
        return _bronze_table_with_repairs(target, feed).append_once(
            reparsed, _REPAIR_LOAD
        )

    return run_concurrently(
        target.spark, {feed.bronze.name: partial(repair_feed, feed) for feed in FEEDS}
    )


def read_repair_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per value changed by :func:`repair_bronze`."""
    return union_by_name(
        _bronze_table_with_repairs(warehouse, feed)
        .of_load(_REPAIR_LOAD)
        .read()
        .withColumn("table_name", F.lit(feed.bronze.name))
        .select("table_name", "event_id", "loaded_at", F.inline("repairs"))
        for feed in FEEDS
    )


def _bronze_table_with_repairs(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the bronze table with a ``repairs`` column, so one pass writes both data and log."""
    return warehouse.table(feed.bronze.plus(repairs=repairs.REPAIRS_TYPE))


def replay_rejects(
    warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> dict[str, int]:
    """Repair rejects that have not been retried yet and ingest those that then pass validation.

    Replayed messages keep their original receipt time and are recorded in ``replayed_messages``.

    Returns:
        The number of rows appended per bronze table.
    """
    row_counts = Counter(
        {warehouse.table(feed.bronze).create().spec.name: 0 for feed in feeds}
    )
    replay_log = warehouse.table(REPLAYED_MESSAGES).create()

    def process_batch(rejects: DataFrame, load: Load) -> None:
        classified = bronze.classify_messages(
            repairs.repair_rejects(rejects, feeds), feeds
        )
        accepted = load.once("accepted", classified.where(F.isnull("reason")))
        row_counts.update(
            append_valid_messages(accepted, warehouse, load.load_id, feeds)
        )
        replay_log.append_once(accepted, load.load_id)

    run_stream(
        warehouse.table(REJECTS).stream(), warehouse, "replay_rejects", process_batch
    )
    return dict(row_counts)
