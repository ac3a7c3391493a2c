"""Prepare a warehouse or a catalog namespace for ingestion."""

from functools import partial

from wardline.feeds import FEEDS
from wardline.session import run_concurrently
from wardline.sources.database import ManagedTable
from wardline.sources.stores import Source, Target
from wardline.sources.tables import Table

HISTORY_LOAD = "history"


def create_bronze(target: Target) -> list[Table | ManagedTable]:
    """Create the three bronze tables if they don't exist. Existing rows are never modified."""
    return [target.table(feed.bronze).create() for feed in FEEDS]


def import_bronze(
    source: Source, target: Target, load_id: str = HISTORY_LOAD
) -> dict[str, int]:
    """Append the bronze tables of ``source`` to ``target`` unchanged. Idempotent per ``load_id``.

    Returns:
        The number of rows appended per table.
    """
    tasks = {
        table.spec.name: partial(table.append_once, source.read(table.spec), load_id)
        for table in create_bronze(target)
    }
    return run_concurrently(target.spark, tasks)
