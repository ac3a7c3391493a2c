"""Daily pipeline: publish pending files, ingest the messages, then refresh silver and gold."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from wardline.feeds import FEEDS, Feed
from wardline.jobs.publish import publish_pending
from wardline.jobs.refresh import refresh_gold, refresh_silver
from wardline.session import run_concurrently
from wardline.sources.stores import Target
from wardline.sources.tables import Warehouse
from wardline.streaming.ingest import get_destination_tables, ingest

log = logging.getLogger(__name__)

Counts = dict[str, int]


def run_daily(
    target: Target,
    files: Mapping[Feed, DataFrame],
    sources: Mapping[str, DataFrame],
    run_time: datetime,
    retry_delay: timedelta = timedelta(minutes=5),
    forward: Callable[[Warehouse], int] | None = None,
) -> dict[str, Counts]:
    """Run the pipeline stages sequentially.

    A failed stage is retried once after ``retry_delay``; a second failure aborts the run. Every
    stage is idempotent, so an interrupted run can simply be restarted.

    Args:
        files: The stream of export files for each feed.
        sources: The message streams to ingest, by name; no others are read. Include the published
            messages unless they are forwarded to another source.
        forward: Optional callback that forwards a workspace's published messages before ingestion.

    Returns:
        For each stage, the number of messages sent per topic or rows written per table.
    """

    def ingest_sources() -> Counts:
        feeds = list(files) or FEEDS
        table_names = [
            target.table(spec).create().spec.name
            for spec in get_destination_tables(feeds)
        ]
        tasks = {
            source: partial(ingest, stream, target, feeds, source=source)
            for source, stream in sources.items()
        }
        source_counts = run_concurrently(target.spark, tasks).values()
        return {
            name: sum(counts[name] for counts in source_counts) for name in table_names
        }

    stages = {
        "publish": lambda: publish_pending(files, target.workspace),
        **(
            {"forward": lambda: {"messages": forward(target.workspace)}}
            if forward
            else {}
        ),
        "ingest": ingest_sources,
        "silver": lambda: refresh_silver(target, target, run_time),
        "gold": lambda: refresh_gold(target, target),
    }
    return {
        name: _run_with_retry(name, stage, retry_delay)
        for name, stage in stages.items()
    }


def _run_with_retry(name: str, stage: Callable[[], Counts], delay: timedelta) -> Counts:
    try:
        return stage()
    except Exception:
        log.exception("stage %s failed; trying once more in %s", name, delay)
    time.sleep(delay.total_seconds())
    return stage()
