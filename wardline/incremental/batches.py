"""Incremental refresh of materialized reports as batches are added to the fact tables.

A view combines a regular plan with a rule that identifies the rows a batch may have affected. Those
rows are recomputed with the same plan and replaced, so a view always matches a full rebuild, and a
late or superseded event can insert, update or delete rows of any age.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.feeds import BED_EVENTS, Feed
from wardline.incremental.facts import FactUpdate
from wardline.incremental.merging import replace_rows
from wardline.operators.joins import union_by_name
from wardline.schemas import TableSpec, table_spec
from wardline.sources.loads import Load
from wardline.sources.tables import Table, Warehouse

_BED_LOAD_TIME = table_spec("live_bed_clock", loaded_at="timestamp")


@dataclass(frozen=True)
class Batch:
    """A single load, with each feed's new bronze rows and the resulting fact table changes."""

    warehouse: Warehouse
    load: Load
    deliveries: Mapping[Feed, DataFrame]
    facts: Mapping[Feed, FactUpdate]

    def is_first_for(self, table: Table) -> bool:
        """Check whether ``table`` was missing on the first attempt of this batch.

        A failed initial write leaves a directory that must not be mistaken for a complete table.
        """
        missing_marker = f"{table.spec.name}-missing"
        if not table.exists():
            self.load.mark_done(missing_marker)
        return self.load.has_done(missing_marker)

    @cached_property
    def bed_clock(self) -> tuple[Column, Column]:
        """The bed feed's ``loaded_at`` high-water mark, before and after this batch."""
        state_table = self.warehouse.table(_BED_LOAD_TIME)
        # If no high-water mark is stored yet, initialize it from the fact table.
        previous_df = (
            self.facts[BED_EVENTS].stored
            if self.is_first_for(state_table)
            else state_table.read()
        )
        load_time_dfs = [
            previous_df.selectExpr("loaded_at AS before", "loaded_at"),
            self.deliveries[BED_EVENTS].select("loaded_at"),
        ]
        latest_df = union_by_name(load_time_dfs).selectExpr(
            "max(before) AS before", "max(loaded_at) AS loaded_at"
        )
        latest_df = self.load.once(_BED_LOAD_TIME.name, latest_df)
        state_table.replace(latest_df)
        micros = latest_df.select(
            F.unix_micros("before"), F.unix_micros("loaded_at")
        ).first()
        previous_ts, current_ts = (
            F.timestamp_micros(F.lit(value).cast("bigint")) for value in micros
        )
        return previous_ts, current_ts


class Report(Protocol):
    """A table that is refreshed after each batch from its ``feeds``."""

    table: TableSpec
    feeds: Sequence[Feed]

    def update(self, batch: Batch) -> None: ...


@dataclass(frozen=True)
class RefreshScope:
    """The subset of a view that a batch may have changed.

    Attributes:
        facts: The stored facts needed to recompute the subset, one DataFrame per feed.
        pick: Filters the view's rows to the subset.
    """

    facts: Sequence[DataFrame]
    pick: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class View:
    """A materialized report that recomputes only the rows affected by a batch.

    Attributes:
        compute: Builds the report from the batch and the facts for each of ``feeds``.
        scope: Determines what to recompute from the batch and the view's stored rows.
    """

    table: TableSpec
    feeds: Sequence[Feed]
    compute: Callable[..., DataFrame]
    scope: Callable[[Batch, DataFrame], RefreshScope]

    def update(self, batch: Batch) -> None:
        """Refresh the report incrementally, or build it from all facts if it is new."""
        table = batch.warehouse.table(self.table)
        stored_df = table.read_or_empty()
        if batch.is_first_for(table):
            scope = RefreshScope(
                [batch.facts[feed].stored for feed in self.feeds], lambda df: df
            )
        else:
            scope = self.scope(batch, stored_df)
        recomputed_df = self.compute(batch, *scope.facts)
        replace_rows(
            table, scope.pick(stored_df), scope.pick(recomputed_df), batch.load
        )
